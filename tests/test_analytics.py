"""Test approximate aggregates against exact results and models against held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

from ledgerload.analytics import anomalies, deal_types, estimates, links, queries
from ledgerload.feeds import ACCOUNTS, DEALS, POSTINGS
from ledgerload.sources.raw_tables import RawTables
from tests.comparison import assert_rows_equal
from tests.rows import create_typed_df


def create_accounts_df(spark, currency_by_account):
    rows = [
        (account, "2020-01-01", currency)
        for account, currency in currency_by_account.items()
    ]
    return create_typed_df(spark, ACCOUNTS, "account_rk valid_from currency_rk", *rows)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    postings_by_period = defaultdict(list)
    for row in (
        RawTables(spark, data_dir).typed(POSTINGS).dropna(subset="oper_date").collect()
    ):
        for period in ("all", row.oper_date.isoformat()[:7]):
            postings_by_period[period].append(row)

    profile_rows = queries.approx_distinct_profile(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in profile_rows],
        [(name, len(rows)) for name, rows in postings_by_period.items()],
    )
    for period, _, *approx_counts in profile_rows:
        pairs = {
            (row.debit_account_rk, row.credit_account_rk)
            for row in postings_by_period[period]
        }
        distinct_values = (
            {row.posting_rk for row in postings_by_period[period]} - {None},
            {account for pair in pairs for account in pair} - {None},
            {pair for pair in pairs if None not in pair},
        )
        for approx_count, values in zip(approx_counts, distinct_values):
            assert abs(approx_count - len(values)) <= 0.03 * len(values)


def test_empty_postings_return_grand_total_row(spark, empty_dir):
    assert_rows_equal(
        queries.approx_distinct_profile(spark, empty_dir), [("all", 0, 0, 0, 0)]
    )


def test_quantiles_are_input_amounts_within_rank_tolerance(spark, at_scale):
    rng = Random(4)
    amounts = {
        1: [Decimal(rng.randrange(-(10**6), 10**9)) / 100 for _ in range(30_000)],
        # These decimals all round to the same floating-point value.
        2: [Decimal("999999999999999") + Decimal(n) / 10**8 for n in range(700)],
        3: [Decimal(5)] * 400 + [Decimal(0)] * 3,
        4: [Decimal("0.5")],
    }
    rows = [
        ("15-01-2024", key, f"{a:f}") for key, values in amounts.items() for a in values
    ]
    rows += [("15-01-2024", 1, "NA"), ("never", 1, "5"), ("15-01-2024", 9, "5")]
    postings_df = create_typed_df(
        spark, POSTINGS, "oper_date debit_account_rk debit_amount", *rows
    )
    accounts_df = create_accounts_df(spark, {key: key for key in amounts})

    quantiles = estimates.amount_quantiles(postings_df, accounts_df).collect()

    assert len(quantiles) == len(amounts) * len(estimates.PERCENTS)
    for _, currency, percentile, row_count, amount in quantiles:
        sorted_amounts = sorted(amounts[currency])
        min_rank = math.floor((percentile - 0.1) * len(sorted_amounts) / 100)
        max_rank = math.ceil((percentile + 0.1) * len(sorted_amounts) / 100)
        assert row_count == len(sorted_amounts)
        assert amount in sorted_amounts[max(min_rank - 1, 0) : max_rank]


def test_account_groups_ignore_hubs_and_infrequent_counterparties(spark):
    recurring_pairs = [(1, 2), (3, 4), (9, 1), (9, 3), (9, 5)]
    rows = [("01-01-2024", a, b) for a, b in recurring_pairs] + [
        ("02-01-2024", b, a) for a, b in recurring_pairs
    ]
    rows += [
        ("01-01-2024", 2, 3),
        ("01-01-2024", 3, 2),
        ("never", 2, 3),
        ("02-01-2024", 2, None),
    ]
    postings_df = create_typed_df(
        spark, POSTINGS, "oper_date debit_account_rk credit_account_rk", *rows
    )

    groups_df = links.find_account_groups(postings_df, min_days=2, max_links=2)
    assert_rows_equal(groups_df, [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)])


def test_deal_type_model_outperforms_first_word_baseline_on_held_out_deals(spark):
    rng = Random(5)
    type_specs = {
        "card": ("Карта", 4),
        "loan": ("Кредит", 5.5),
        "mortgage": ("Ипотека", 7),
    }
    rows = []
    for deal_rk in range(3000):
        label = rng.choice(["loan", *type_specs])
        word = type_specs[label][0] if rng.random() < 0.6 else "Договор"
        amount = 10 ** rng.gauss(type_specs[label][1], 0.4)
        rows.append((deal_rk, f"{word} № {deal_rk}", label, f"{amount:.2f}"))
    edge_case_rows = [
        (-1, None, None, None),
        (-2, "Невиданное", "NA", "-5"),
        (-3, " ", "", "9" * 15),
    ]
    columns = "deal_rk deal_name deal_type deal_sum"
    deals_df = create_typed_df(
        spark, DEALS, columns, *rows, *rows[:50], *edge_case_rows
    )

    predictions_df = deal_types.predict_deal_types(deals_df)

    label_counts_by_word = defaultdict(Counter)
    for deal_rk, name, label, _ in rows:
        label_counts_by_word[name.split()[0]][label] += deal_rk % 5 != 0
    majority_labels = {
        word: counts.most_common(1)[0][0]
        for word, counts in label_counts_by_word.items()
    }
    baseline_correct = [
        majority_labels[name.split()[0]] == label for _, name, label, _ in rows[::5]
    ]
    held_out_count, accuracy = deal_types.held_out_accuracy(predictions_df).first()
    assert held_out_count == len(baseline_correct)
    assert accuracy > sum(baseline_correct) / len(baseline_correct) + 0.1
    predictions = predictions_df.collect()
    assert Counter(row.subset for row in predictions) == {
        "train": 2400,
        "test": 600,
        "unlabelled": 3,
    }
    assert {row.predicted_type for row in predictions} == set(type_specs)


def test_held_out_labels_are_excluded_from_training(spark):
    columns = "deal_rk deal_name deal_type"
    held_out_rows = [(5, "Вклад", "deposit"), (10, "Вклад", "deposit")]
    for training_rows, expected in (([], None), ([(1, "Кредит", "loan")], "loan")):
        deals_df = create_typed_df(
            spark, DEALS, columns, *held_out_rows, *training_rows
        )
        predictions = deal_types.predict_deal_types(deals_df).collect()
        assert {row.predicted_type for row in predictions} == {expected}


def test_injected_anomalies_rank_first_with_expected_reasons(spark):
    rng, noon = Random(6), "2024-01-15 12:00:00"

    def make_posting(
        posting_rk, payer=1, payee=2, amount="1000", credit=None, entered=noon
    ):
        return posting_rk, "15-01-2024", payer, payee, amount, credit or amount, entered

    baseline_rows = [
        make_posting(n, payer, 2, f"{base_amount * rng.uniform(0.7, 1.4):.2f}")
        for n in range(3000)
        for payer, base_amount in ((1, 1000), (3, 1_000_000))
    ]
    injected_anomalies = {
        "amount": make_posting(-1, amount="1000000"),
        "partner": make_posting(-2, payee=3),
        "timing": make_posting(-3, entered="2024-03-01 03:00:00"),
        "sides": make_posting(-4, credit="100"),
        "account": make_posting(-5, payer=404),
        "day": (-8, "31-02-2024", *make_posting(-8)[2:]),
    }
    benign_rows = [
        make_posting(-6, amount=None, entered=None),
        make_posting(-7, payer=2),
    ]
    rows = [
        *baseline_rows,
        *injected_anomalies.values(),
        make_posting(-9, payer=None),
        *benign_rows,
    ]
    columns = " ".join(POSTINGS.without("purpose").columns)
    postings_df = create_typed_df(spark, POSTINGS, columns, *rows)

    scored_df = anomalies.score_postings(
        postings_df, create_accounts_df(spark, {1: 1, 2: 1, 3: 1})
    )
    ranked = anomalies.rank_anomalies(scored_df).orderBy("rank").collect()

    reasons = {row.posting_rk: row.main_reason for row in ranked}
    assert reasons == {row[0]: reason for reason, row in injected_anomalies.items()} | {
        -9: "account"
    }
    assert [row.rank for row in ranked] == [1, 2, 3, 4, 5, 6, 7]
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert 900 < ranked[0].usual_amount < 1100


def test_models_handle_edge_case_rows(spark, awkward_dir):
    ranked = queries.unusual_postings(spark, awkward_dir).collect()
    assert sorted(row.rank for row in ranked) == list(range(1, len(ranked) + 1))
    assert all(math.isfinite(row.score) for row in ranked)

    deals = queries.fill_deal_type(spark, awkward_dir).collect()
    assert len({row.deal_rk for row in deals}) == len(deals)
    training_labels = {row.deal_type for row in deals if row.subset == "train"}
    assert {row.predicted_type for row in deals} <= training_labels
