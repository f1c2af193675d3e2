"""Tests that physical plans scale: shuffles, skew handling, broadcasts and column pruning."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, uuid

from ledgerload.analytics import anomalies, links
from ledgerload.errors import LoadError
from ledgerload.feeds import ACCOUNTS, BALANCES, POSTINGS, RATES
from ledgerload.filesystem import exists
from ledgerload.inbox.contents import field_values
from ledgerload.marts import queries as marts
from ledgerload.marts.balances import account_daily_balance
from ledgerload.marts.turnover import (
    account_daily_turnover,
    convert_postings_to_roubles,
)
from ledgerload.marts.valuation import ASSET
from ledgerload.operators.conform import conform_to_schema
from ledgerload.operators.frames import broadcast_if_small
from ledgerload.operators.screening import get_valid_rows, validate_rows
from ledgerload.operators.versions import VersionLookup
from ledgerload.plans import mart_layer, merges
from ledgerload.quality import queries as quality
from ledgerload.scratch import materialize, scratch_scope, get_checkpoint_folder, staged
from ledgerload.session import configure, temporary_settings
from ledgerload.sources.files import read_feed
from ledgerload.sources.inbox_folder import read_inbox
from ledgerload.sources.raw_tables import RawTables
from tests.comparison import assert_rows_equal
from tests.metrics import counting_rows
from tests.rows import put, create_typed_df


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_file_parsing_avoids_shuffles_and_python_udfs(spark, tmp_path, plan_of):
    put(tmp_path / "1.ft_posting_f.csv", b"posting_rk\n1\n")
    valid_df = get_valid_rows(
        validate_rows(read_feed(spark, str(tmp_path), POSTINGS), POSTINGS)
    )
    for df in (valid_df, field_values(read_inbox(spark, str(tmp_path)))):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "Python" not in plan
        assert plan.count("tryValidateUTF8String") == 1


def test_single_line_records_in_large_file_are_not_shuffled(
    spark, tmp_path, plan_of, at_scale
):
    path = put(tmp_path / "f.csv", b'purpose\n"a;b"\n')
    plan = plan_of(read_feed(spark, path, POSTINGS, whole_file_bytes=0))
    assert "partitioning" not in plan


def test_currency_conversion_does_not_shuffle_postings(
    spark, sample_dir, plan_of, at_scale
):
    plan = plan_of(marts.postings_in_roubles(spark, sample_dir))
    assert "partitioning" not in plan
    assert "NestedLoop" not in plan
    assert "purpose" not in plan


def test_skewed_key_is_split_when_dimension_is_too_large_to_broadcast(spark, at_scale):
    day = "DATE '2024-01-15'"
    skewed_key = "IF(id % 3 = 0, id, 1) AS key"
    facts_df = spark.range(0, 60_000, 1, 12).selectExpr(skewed_key, f"{day} AS day")
    versions_df = spark.range(9).selectExpr(
        "id", f"{day} AS valid_from", f"{day} AS valid_to"
    )
    lookup = VersionLookup(versions_df, facts_df, ["valid_from"], broadcast_bytes=0)
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(configure(spark), skew_settings):
        joined_df = lookup.attach(
            facts_df.withColumn("text", uuid(lit(1))), "key", "day"
        )
        tasks = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.max("text"))
            .collect()
        )
    assert max(task[1] for task in tasks) < 60_000 / 8


@pytest.fixture
def small_tasks(spark, at_scale):
    """Lower the AQE skew thresholds so that test-sized partitions get split."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(configure(spark), settings):
        yield


def postings(spark, count, *exprs):
    return conform_to_schema(
        spark.range(0, count, 1, 12).selectExpr(*exprs), POSTINGS.schema
    )


def test_large_connected_component_does_not_cause_task_skew(spark, small_tasks):
    account_exprs = "id + 1 AS debit_account_rk", "id div 15 AS credit_account_rk"
    tree_df = postings(spark, 30_000, "DATE '2024-01-15' AS oper_date", *account_exprs)
    with counting_rows(spark) as metrics:
        groups = links.find_account_groups(tree_df, min_days=1).collect()
    assert {(row.group_rk, row.group_size) for row in groups} == {(0, 30_001)}
    assert metrics.largest_task < 30_000 / 2


def test_hot_account_counterparties_do_not_cause_task_skew(spark, small_tasks):
    account_exprs = (
        "IF(id % 3 = 0, id, 1) AS debit_account_rk",
        "xxhash64(id) AS credit_account_rk",
    )
    postings_df = postings(
        spark, 30_000, "DATE '2024-01-15' AS oper_date", *account_exprs
    )
    with counting_rows(spark) as metrics:
        assert (
            anomalies.score_postings(
                postings_df, create_typed_df(spark, ACCOUNTS, "")
            ).count()
            == 30_000
        )
    assert metrics.largest_task < 30_000 / 4


def test_scoring_shuffles_postings_three_times_without_broadcasts(
    spark, at_scale, monkeypatch
):
    patch_target = "ledgerload.operators.versions.broadcast_if_small"
    monkeypatch.setattr(patch_target, lambda df, limit: df.hint("merge"))
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    day = "DATE '2024-01-15'"
    versions_df = spark.range(20).selectExpr("id AS account_rk", f"{day} AS valid_from")
    account_exprs = (
        "id % 20 AS debit_account_rk",
        "int(sqrt(id % 97)) AS credit_account_rk",
    )
    entered_at_expr = (
        "make_timestamp_ntz(2024, 1, 15, int(id % 23), 0, 0) AS entered_at"
    )
    postings_df = postings(
        spark,
        20_000,
        "id AS posting_rk",
        f"{day} AS oper_date",
        *account_exprs,
        entered_at_expr,
    )
    with counting_rows(spark) as metrics:
        scored_rows = anomalies.score_postings(
            postings_df, conform_to_schema(versions_df, ACCOUNTS.schema)
        ).collect()
    assert len(scored_rows) == 20_000
    assert metrics.shuffled < 3.5 * 20_000


def test_null_account_keys_do_not_cause_task_skew(spark, small_tasks, monkeypatch):
    patch_target = "ledgerload.operators.versions.broadcast_if_small"
    monkeypatch.setattr(patch_target, lambda df, limit: df.hint("merge"))
    day = "DATE '2024-01-15'"
    key_exprs = "id AS account_rk", "id AS currency_rk"
    versions_df = spark.range(99).selectExpr(
        *key_exprs, f"{day} AS valid_from", "2 AS rate"
    )
    account_exprs = [
        f"IF(id % 3 = 0, id % 99, NULL) AS {side}_account_rk"
        for side in ("debit", "credit")
    ]
    other_exprs = (
        "xxhash64(id) AS posting_rk",
        f"{day} AS oper_date",
        "1 AS debit_amount",
    )
    postings_df = postings(spark, 30_000, *account_exprs, *other_exprs)
    accounts_df = conform_to_schema(versions_df.drop("rate"), ACCOUNTS.schema)
    rates_df = conform_to_schema(versions_df.drop("account_rk"), RATES.schema)
    with counting_rows(spark) as metrics:
        converted_rows = convert_postings_to_roubles(
            postings_df, accounts_df, rates_df
        ).collect()
    assert Counter(row.debit_roubles for row in converted_rows) == {
        2: 10_000,
        None: 20_000,
    }
    assert 0 < metrics.largest_task < 30_000 / 4


def test_late_merge_shuffles_only_keys_of_other_partitions(
    spark, warehouse, at_scale, monkeypatch
):
    base_exprs = (
        "id AS posting_rk",
        "date_add(DATE '2024-01-01', int(id % 20)) AS oper_date",
    )
    long_text_expr = "concat_ws('', transform(sequence(1, 20), n -> md5(string(id * 20 + n)))) AS purpose"
    table = warehouse.table("ds.postings")
    merges.merge_postings(postings(spark, 2000, *base_exprs, long_text_expr), table)

    monkeypatch.setattr(merges, "broadcast_if_small", lambda df: df.hint("merge"))
    late_df = postings(
        spark, 1, *base_exprs, "TIMESTAMP_NTZ '2024-06-01 00:00:00' AS entered_at"
    )
    with counting_rows(spark) as metrics:
        assert merges.merge_postings(late_df, table).count() == 1
    assert metrics.shuffled_bytes < 2000 * 640 / 4
    assert metrics.written < 2000 / 4


def test_incremental_balances_start_from_latest_report_per_account(spark, data_dir):
    tables = RawTables(spark, data_dir)
    since = date(2024, 6, 20)
    inputs = [tables.typed(feed) for feed in (BALANCES, POSTINGS, ACCOUNTS, RATES)]
    with counting_rows(spark) as full_metrics:
        expected = [
            row
            for row in account_daily_balance(*inputs).collect()
            if row.on_date >= since
        ]
    with counting_rows(spark) as incremental_metrics:
        assert_rows_equal(account_daily_balance(*inputs, since=since), expected)
    assert incremental_metrics.written < full_metrics.written / 2


def test_daily_balances_are_written_without_shuffle(spark, warehouse, at_scale):
    start = date(2024, 1, 1)
    accounts_df = spark.range(100).select(col("id").alias("account_rk"))
    account_columns = {"valid_from": lit(start), "characteristic": lit(ASSET)}
    balances_df = accounts_df.withColumns(
        {"on_date": lit(start), "balance_out": lit(5)}
    )
    date_expr = f"date_add(DATE '{start}', int(id)) AS oper_date"
    inputs = {
        BALANCES.name: conform_to_schema(balances_df, BALANCES.schema),
        POSTINGS.name: postings(
            spark, 180, date_expr, "7 AS debit_account_rk", "1 AS debit_amount"
        ),
        ACCOUNTS.name: conform_to_schema(
            accounts_df.withColumns(account_columns), ACCOUNTS.schema
        ),
        RATES.name: create_typed_df(spark, RATES, ""),
    }
    with counting_rows(spark) as metrics:
        mart_df = mart_layer.ACCOUNT_BALANCE.build(
            lambda feed: inputs[feed.name], warehouse
        )
    assert_rows_equal(
        mart_df.select("account_rk", "on_date", "balance_out"),
        [
            (n, start + timedelta(d), 5 + d * (n == 7))
            for n in range(100)
            for d in range(180)
        ],
    )
    assert metrics.shuffled < 100 * 180 / 2
    assert len(mart_df.inputFiles()) == 180


def test_turnover_limits_task_memory_for_large_input_partition(spark, at_scale):
    date_expr = "date_add(DATE '2024-01-01', int(id % 200)) AS oper_date"
    account_exprs = (
        "id div 200 AS debit_account_rk",
        "-1 - id div 200 AS credit_account_rk",
    )
    amount_exprs = "1 AS debit_amount", "2 AS credit_amount"
    postings_df = postings(
        spark, 400_000, date_expr, *account_exprs, *amount_exprs
    ).coalesce(1)
    dimensions = [create_typed_df(spark, feed, "") for feed in (ACCOUNTS, RATES)]
    with counting_rows(spark) as metrics:
        turnover_df = account_daily_turnover(postings_df, *dimensions)
        value_counts = turnover_df.groupBy(turnover_df.columns[2:]).count().collect()
    assert_rows_equal(
        value_counts, [(1, 0, 0, 0, 1, 1, 400_000), (0, 2, 0, 0, 1, 1, 400_000)]
    )
    assert 0 < metrics.task_memory < 800_000 * 128


def test_quality_check_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(quality.late_postings(spark, sample_dir))
    assert "ReadSchema: struct<oper_date:string,entered_at:string>" in plan


def test_broadcast_threshold_applies_to_uncompressed_size(spark, plan_of):
    compressible_df = materialize(
        spark.range(1000).selectExpr("id", "repeat('x', 1000) AS text")
    )
    for limit, expected_join in (
        (2_000_000, "BroadcastHashJoin"),
        (500_000, "SortMergeJoin"),
    ):
        assert expected_join in plan_of(
            spark.range(9).join(broadcast_if_small(compressible_df, limit), "id")
        )


def test_intermediate_results_use_checkpoint_folder_and_are_cleaned_up(spark):
    with scratch_scope(), staged(spark.range(3)) as staged_df:
        paths = staged_df.inputFiles() + materialize(staged_df).inputFiles()
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path for path in paths
    )
    assert not any(exists(spark, path) for path in paths)


def test_cluster_requires_configured_checkpoint_folder():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
