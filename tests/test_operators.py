"""Test skew-handling operators against a Python reference, with many tasks and no broadcasts."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ledgerload.operators.frames import BROADCAST_BYTES
from ledgerload.operators.graph import connected_components, find_roots
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.operators.versions import VersionLookup
from ledgerload.session import temporary_settings
from tests.comparison import assert_rows_equal
from tests.rows import create_df

pytestmark = pytest.mark.usefixtures("at_scale")


def test_preceding_aggregates_span_partitions(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, None, "a", "b"]),
            n,
            rng.choice([None, -3, 5, n]),
        )
        for n in range(600)
    ]
    value_col = col("value")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        actual = with_preceding_aggregates(
            create_df(
                spark, "key string, place int, value int", *rng.sample(rows, len(rows))
            ),
            ["key"],
            ["place"],
            sums={"total": value_col},
            minima={"least": value_col},
            maxima={"most": value_col},
        )
        actual = actual.withColumn("task", spark_partition_id()).collect()

    def build_expected_row(key, position, value):
        preceding = [v for k, _, v in rows[:position] if k == key and v is not None]
        min_max = min(preceding, default=None), max(preceding, default=None)
        return key, position, value, sum(preceding), *min_max

    assert_rows_equal(
        [row[:-1] for row in actual], [build_expected_row(*row) for row in rows]
    )
    hot_rows_per_partition = Counter(row.task for row in actual if row.key == "hot")
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 3


@pytest.mark.parametrize("limit", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def test_point_in_time_join_selects_one_effective_version_per_fact(spark, limit):
    rng = Random(2)
    days = [date(2023, 12, 20) + timedelta(n) for n in range(80)]
    version_starts = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice(days)) for _ in range(70)
    ]
    durations = [timedelta(days) for days in (-2, 0, 1, 3, 40)]
    versions = [
        (key, start, start + rng.choice(durations), rng.choice([None, 1, 2]))
        for key, start in version_starts + version_starts[:20]
    ]
    versions += [
        (2, date(1, 1, 1), None, 7),
        (2, days[5], None, 8),
        (3, None, days[-1], 9),
    ]
    facts = list(product((1, 1, 2, 3, 4, None), (*days, None, date.max, date.min)))

    def get_value_as_of(key, day):
        matching_versions = [
            (start, end or date.min, value or 0)
            for k, start, end, value in versions
            if k == key
            and None not in (key, day, start)
            and start <= day <= (end or date.max)
        ]
        return max(matching_versions)[2] or None if matching_versions else None

    facts_df = create_df(spark, "id int, day date", *facts)
    dimension_df = create_df(
        spark, "key int, valid_from date, valid_to date, value int", *versions
    )
    joined_df = VersionLookup(dimension_df, facts_df, ["value"], limit).attach(
        facts_df, "id", "day"
    )
    assert_rows_equal(joined_df, [(*fact, get_value_as_of(*fact)) for fact in facts])


def test_finds_roots_and_detects_cycles(spark):
    parents = {n: n - 1 for n in range(1, 34)} | {0: None, 50: None}
    cyclic_parents = {
        100: 100,
        101: 102,
        102: 103,
        103: 104,
        104: 101,
        105: 101,
        106: 105,
    }
    roots_df = find_roots(
        create_df(
            spark, "node bigint, parent bigint", *(parents | cyclic_parents).items()
        )
    )
    expected = (
        [(n, 0, n) for n in range(34)]
        + [(50, 50, 0)]
        + [(n, None, None) for n in cyclic_parents]
    )
    assert_rows_equal(roots_df, expected)


def test_connected_components_of_long_paths_cycles_and_stars(spark):
    nodes = Random(3).sample(range(-200, 200), 130)
    path = nodes[:90]
    cycle = nodes[90:110]
    star = nodes[110:]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], n) for n in star),
    ]
    edges += [*edges[:9], (999, None)]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", *edges))
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for component in (path, cycle, star)
            for node in component
        ],
    )
