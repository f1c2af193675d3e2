"""Account balance marts: daily roll-forward, reconciliation and currency position.

Postings are pre-aggregated by account and day, so each window partition holds at most one row per
calendar day, regardless of how many postings an account has.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ledgerload.feeds import CURRENCIES
from ledgerload.functions.dates import month_start
from ledgerload.functions.money import (
    SUBTOTAL_TYPE,
    TOTAL_TYPE,
    convert_total,
    apply_sign,
    sum_or_zero,
)
from ledgerload.marts.valuation import (
    Valuation,
    build_account_lookup,
    convert_to_roubles,
    get_latest_reported_balances,
    sides,
)
from ledgerload.operators.frames import (
    all_not_null,
    broadcast_if_small,
    estimate_num_partitions,
)
from ledgerload.operators.running import with_preceding_aggregates
from ledgerload.operators.versions import VersionLookup
from ledgerload.scratch import materialize

_BALANCES_PER_TASK = 2_000_000
# Days of a month are encoded as a bitmask using bits 1 to 31.
_MONTH_BITS = 32


def account_daily_balance(
    balances: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Compute each account's closing balance for every day on which the bank has postings.

    The balance is the last reported balance plus subsequent net turnover, using the sign effective
    that day. An account has no rows before its first report or on days when it has no sign. If
    ``since`` is set, earlier days are excluded and each account is rolled forward from its last
    report on or before that date.

    Balances are exploded to daily rows only after the final shuffle. Each task then holds a range
    of months and accounts, so the output can be written partitioned by day without another shuffle.
    """
    account_days = (
        _aggregate_recent_account_days(balances, postings, since)
        if since
        else _aggregate_account_days(balances, postings)
    )
    intervals = materialize(
        _build_balance_intervals(
            account_days, _build_booking_calendar(balances, postings, since)
        )
    )
    valuation = Valuation(accounts, rates, intervals.select("account_rk", "month"))
    row_count = intervals.agg(zeroifnull(F.sum(bit_count("days")))).first()[0]
    num_partitions = estimate_num_partitions(
        postings.sparkSession, row_count, _BALANCES_PER_TASK
    )

    balance = (col("reported") + apply_sign(col("net_since"), col("sign"))).cast(
        SUBTOTAL_TYPE
    )
    daily_balances = (
        valuation.accounts.cut(intervals, "account_rk", "month", "days")
        .filter(all_not_null("sign"))
        .withColumn("balance", balance)
        .drop("reported", "net_since", "sign", "ledger_account")
        .repartitionByRange(num_partitions, "month", "account_rk")
        .withColumn("day", explode(sequence(lit(1), lit(_MONTH_BITS - 1))))
        .filter(bit_get("days", "day") == 1)
        .withColumn("on_date", date_add("month", col("day") - 1))
    )
    return valuation.attach_rate(daily_balances, "on_date").select(
        "account_rk",
        "on_date",
        "reported_on",
        col("balance").cast(TOTAL_TYPE).alias("balance_out"),
        convert_total(col("balance"), col("rate")).alias("balance_roubles"),
    )


def reconcile_balances(
    balances: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return pairs of consecutive reported balances whose change does not match the postings.

    A pair is also returned, with a null ``difference``, if the account has no sign on the later day.
    """
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    running_totals = {
        side: F.sum(side).over(account_window).cast(SUBTOTAL_TYPE)
        for side in ("debit", "credit")
    }
    balance_pairs = (
        _aggregate_account_days(balances, postings)
        .filter(all_not_null("account_rk"))
        .withColumns(running_totals)
        .filter(all_not_null("reported"))
        .select(
            "account_rk",
            "on_date",
            "reported",
            lag("on_date").over(account_window).alias("previous_date"),
            lag("reported").over(account_window).alias("previous"),
            *[
                (col(side) - lag(side).over(account_window)).alias(f"{side}_sum")
                for side in running_totals
            ],
        )
        .filter(all_not_null("previous_date"))
    )
    account_lookup = build_account_lookup(
        accounts, balances.select("account_rk", "on_date")
    )
    expected = col("previous") + apply_sign(
        col("debit_sum") - col("credit_sum"), col("sign")
    )
    return (
        account_lookup.attach(balance_pairs, "account_rk", "on_date")
        .select(
            "account_rk",
            "on_date",
            "previous_date",
            col("debit_sum").cast(TOTAL_TYPE),
            col("credit_sum").cast(TOTAL_TYPE),
            expected.cast(TOTAL_TYPE).alias("expected"),
            "reported",
            (col("reported") - expected).cast(TOTAL_TYPE).alias("difference"),
        )
        .filter(~col("difference").eqNullSafe(0))
    )


def compute_currency_position(
    balances: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute assets, liabilities and net rouble position per currency and reporting day.

    Balances are grouped by the account's currency, not the currency on the balance row.
    """
    reported_balances = materialize(get_latest_reported_balances(balances))
    balance = col("balance_out")
    sign = col("sign")
    positions = materialize(
        convert_to_roubles(reported_balances, accounts, rates, "on_date", "balance_out")
        .filter(all_not_null("sign", "currency_rk"))
        .groupBy("on_date", "currency_rk")
        .agg(
            count("*").alias("accounts"),
            sum_or_zero(when(sign > 0, balance)).alias("assets"),
            sum_or_zero(when(sign < 0, balance)).alias("liabilities"),
            sum_or_zero(apply_sign(col("roubles"), sign)).alias("net_roubles"),
            count_if(col("roubles").isNull()).alias("unpriced"),
        )
    )
    currency_lookup = VersionLookup(
        currencies.select(*CURRENCIES.columns),
        positions.select("currency_rk", "on_date"),
        ["letter_code"],
    )
    return currency_lookup.attach(positions, "currency_rk", "on_date").select(
        "on_date", "currency_rk", "letter_code", *positions.columns[2:]
    )


def _aggregate_recent_account_days(
    balances: DataFrame, postings: DataFrame, since: date
) -> DataFrame:
    """Run :func:`_aggregate_account_days` on the rows needed for balances from ``since`` onward."""
    on_date = col("on_date")
    reports = balances.filter(
        all_not_null("account_rk", "balance_out") & (on_date <= since)
    )
    start_dates = materialize(
        reports.groupBy("account_rk").agg(F.max(on_date).alias("start"))
    )
    earliest_start = start_dates.agg(F.min("start")).first()[0] or since
    start_lookup = broadcast_if_small(start_dates)

    def filter_from_start_date(df: DataFrame) -> DataFrame:
        joined = df.filter(on_date >= earliest_start).join(
            start_lookup, "account_rk", "left"
        )
        return joined.filter(on_date >= coalesce("start", lit(since))).drop("start")

    return _aggregate_account_days(balances, postings, filter_from_start_date)


def _aggregate_account_days(
    balances: DataFrame,
    postings: DataFrame,
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Aggregate ``debit``, ``credit`` and the ``reported`` balance by account and day."""
    is_debit = col("is_debit")
    amount = col("amount")
    posting_sides = sides(postings).select(
        "account_rk", col("oper_date").alias("on_date"), "is_debit", "amount"
    )
    return (
        row_filter(posting_sides.filter(all_not_null("on_date")))
        .unionByName(
            get_latest_reported_balances(row_filter(balances)), allowMissingColumns=True
        )
        .groupBy("account_rk", "on_date")
        .agg(
            sum_or_zero(when(is_debit, amount)).cast(SUBTOTAL_TYPE).alias("debit"),
            sum_or_zero(when(~is_debit, amount)).cast(SUBTOTAL_TYPE).alias("credit"),
            F.max("balance_out").alias("reported"),
        )
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def _build_booking_calendar(
    balances: DataFrame, postings: DataFrame, since: date | None
) -> DataFrame:
    """Return each input ``month``, its ``booked`` day bitmask and the count of prior booking months."""
    oper_date = col("oper_date")
    booked_mask = when(
        oper_date >= since if since else lit(True), _bit_mask(dayofmonth(oper_date))
    )
    reported_months = balances.select(month_start("on_date").alias("month"))
    months = materialize(
        postings.select(
            month_start("oper_date").alias("month"), booked_mask.alias("booked")
        )
        .unionByName(reported_months, allowMissingColumns=True)
        .groupBy("month")
        .agg(zeroifnull(bit_or("booked")).alias("booked"))
    )
    sum_exprs = {"month_no": (col("booked") != 0).cast("int")}
    return materialize(
        with_preceding_aggregates(months.dropna(), [], ["month"], sums=sum_exprs)
    )


def _build_balance_intervals(account_days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the balance state after each account-day, with the booking ``days`` until the next one.

    Each interval has one row per ``month``. Days are indexed only across months with bookings, so
    an outlier date centuries away adds one row instead of thousands.
    """
    # At most one row per calendar month, so these are safe to broadcast.
    booking_months = calendar.filter("booked != 0")
    end_no = booking_months.count() * _MONTH_BITS
    month_offset = col("month_no") * _MONTH_BITS
    day_no = month_offset + when(col("booked") != 0, dayofmonth("on_date")).otherwise(0)

    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    report = when(all_not_null("reported"), struct("on_date", "reported", "net"))
    month_range = expr(
        f"sequence(day_no DIV {_MONTH_BITS}, (next_no - 1) DIV {_MONTH_BITS})"
    )
    start_bit = greatest(col("day_no") - month_offset, lit(0))
    end_bit = least(col("next_no") - month_offset, lit(_MONTH_BITS))
    return (
        account_days.filter(all_not_null("account_rk"))
        .join(broadcast(calendar), month_start("on_date") == col("month"))
        .select(
            "account_rk",
            "on_date",
            "debit",
            "credit",
            "reported",
            day_no.alias("day_no"),
        )
        .withColumn(
            "net",
            F.sum(col("debit") - col("credit"))
            .over(account_window)
            .cast(SUBTOTAL_TYPE),
        )
        .withColumn("report", last(report, ignorenulls=True).over(account_window))
        .withColumn("next_no", lead("day_no", default=end_no).over(account_window))
        .filter(all_not_null("report") & (col("day_no") < col("next_no")))
        .withColumn("month_no", explode(month_range))
        .join(broadcast(booking_months), "month_no")
        .select(
            "account_rk",
            "month",
            col("booked")
            .bitwiseAND(_bit_mask(end_bit) - _bit_mask(start_bit))
            .alias("days"),
            col("report.on_date").alias("reported_on"),
            "report.reported",
            (col("net") - col("report.net")).alias("net_since"),
        )
        .filter("days != 0")
    )
