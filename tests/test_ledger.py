"""Ledger: running balances, intervals, bands, interest, spine and grids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators import ledger as L
from tessera.operators.ranges import band_join
from tessera.plans import interest as I

from .conftest import assert_same_rows, bag, duck_over

LEDGER_SCHEMA = ("transaction_id bigint, customer_id bigint, transaction_date date, "
                 "amount decimal(18,2), transaction_type string")
RATES_SCHEMA = "rate_id int, min_balance bigint, max_balance bigint, interest_rate decimal(6,4)"


def _d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


@pytest.fixture
def tiers(spark):
    return spark.createDataFrame([
        (1, 0, 499, Decimal("0.0100")), (2, 500, 999, Decimal("0.0200")),
        (3, 1000, 1499, Decimal("0.0300")), (4, 1500, 9999999, Decimal("0.0400"))], RATES_SCHEMA)


@pytest.fixture
def edge_ledger(spark):
    rows = [
        (1, 1, _d(1), Decimal("400"), "credit"), (2, 1, _d(1), Decimal("99"), "credit"),
        (3, 1, _d(4), Decimal("1"), "credit"),
        (4, 2, _d(1), Decimal("499.50"), "credit"), (5, 2, _d(6), Decimal("500.50"), "credit"),
        (6, 3, _d(2), Decimal("-10"), "credit"),
        (7, 4, _d(9), Decimal("1500"), "debit"),
        (8, 5, _d(13), Decimal("100"), "credit"),
        (9, 6, _d(3), None, None),
        (10, 6, None, Decimal("5"), "credit"),
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_interest_edge_cases(edge_ledger, tiers):
    matched = L.balance_tier_match(L.balance_intervals(edge_ledger, "2024-01-11"), tiers)
    got = {r.customer_id: round(r.interest_earned, 6) for r in L.tiered_interest(matched).collect()}
    # same-day rows share one total; inclusive bounds; a tier gap; a negative
    # balance earns nothing; debits add; a posting after the period end gives
    # negative days; a NULL amount counts 0 (customer 6 holds 0 from the 3rd).
    assert got == {1: 84.97, 2: 150.0, 4: 120.0, 5: -2.0, 6: 0.0}


def test_untiered_intervals(edge_ledger, tiers):
    got = L.untiered_intervals(L.balance_intervals(edge_ledger, "2024-01-11"), tiers)
    assert sorted((r.customer_id, str(r.running_total)) for r in got.collect()) == \
        [(2, "499.50"), (3, "-10.00")]


def test_binned_band_join_equals_broadcast(spark, edge_ledger):
    bands = spark.createDataFrame([
        (1, 0, 499, Decimal("0.01")), (2, 400, 999, Decimal("0.02")),
        (3, 1000, 100000000, Decimal("0.03")), (4, 7, 7, Decimal("0.05"))], RATES_SCHEMA)
    intervals = L.balance_intervals(edge_ledger, "2024-01-11")
    value = F.col("running_total")
    for how in ["inner", "left_anti"]:
        small = band_join(intervals, value, bands, "min_balance", "max_balance", how)
        binned = band_join(intervals, value, bands, "min_balance", "max_balance", how, max_broadcast=0)
        assert bag(small.collect()) == bag(binned.select(*small.columns).collect())


def test_band_join_plans_agree_on_wide_and_hot_bands(spark, sf001):
    bands = spark.createDataFrame([(1, 0, 499, Decimal("0.01")), (2, 19999999, 29999998, Decimal("0.02")),
                                   (3, -5, 10**12, Decimal("0.03")), (4, 30000000, 30000000, Decimal("0.04"))], RATES_SCHEMA)
    intervals = I.balance_intervals_job(spark, sf001).select("customer_id", "running_total")
    intervals = intervals.unionByName(intervals.limit(1).withColumn("running_total", F.lit(29999998).cast("decimal(28,2)"))).cache()
    value = F.col("running_total")
    for how in ["inner", "left_anti"]:
        small, binned = (band_join(intervals, value, bands, "min_balance", "max_balance", how, max_broadcast=n)
                         for n in (100, 0))
        assert small.count() == binned.count()
        assert bag(small.collect()) == bag(binned.select(*small.columns).collect())


def test_interval_days_cover_the_period(spark, sf001):
    intervals = I.balance_intervals_job(spark, sf001)
    per_customer = intervals.groupBy("customer_id").agg(
        F.sum("difference_days").alias("days"), F.min("transaction_date").alias("first"))
    bad = per_customer.where(F.col("days") != F.datediff(F.lit("2024-04-01").cast("date"), "first"))
    assert bad.count() == 0


def test_by_tier_sums_to_tiered(spark, sf001):
    by_tier = I.interest_by_tier_job(spark, sf001).groupBy("customer_id").agg(
        F.sum("interest_earned").alias("s"))
    tiered = I.tiered_interest_job(spark, sf001)
    diff = by_tier.join(tiered, "customer_id", "full").where(
        F.abs(F.col("s") - F.col("interest_earned")) > 1e-6 * F.greatest(F.abs("s"), F.lit(1.0)))
    assert diff.count() == 0


@pytest.mark.parametrize("job,sql", [
    (I.running_balance_job, I.RUNNING_BALANCE_SQL),
    (I.balance_intervals_job, I.BALANCE_INTERVALS_SQL),
    (I.balance_tier_match_job, I.BALANCE_TIER_MATCH_SQL),
    (I.tiered_interest_job, I.TIERED_INTEREST_SQL),
    (I.interest_by_tier_job, I.INTEREST_BY_TIER_SQL),
    (I.interest_by_month_job, I.INTEREST_BY_MONTH_SQL),
    (I.account_statement_job, I.ACCOUNT_STATEMENT_SQL),
    (I.ledger_untiered_balances_job, I.LEDGER_UNTIERED_BALANCES_SQL),
    (I.ledger_date_spine_job, I.LEDGER_DATE_SPINE_SQL),
    (I.customer_day_grid_job, I.CUSTOMER_DAY_GRID_SQL),
    (I.daily_balance_grid_job, I.DAILY_BALANCE_GRID_SQL),
    (I.ledger_transaction_id_unique_job, I.LEDGER_TRANSACTION_ID_UNIQUE_SQL),
    (I.ledger_type_values_job, I.LEDGER_TYPE_VALUES_SQL),
    (I.ledger_out_of_period_job, I.LEDGER_OUT_OF_PERIOD_SQL),
    (I.adjustment_customer_check_job, I.ADJUSTMENT_CUSTOMER_CHECK_SQL),
    (I.ledger_customer_check_job, I.LEDGER_CUSTOMER_CHECK_SQL),
    (I.rate_band_check_job, I.RATE_BAND_CHECK_SQL),
    (I.account_interest_job, I.ACCOUNT_INTEREST_SQL),
    (I.interest_parity_split_job, I.INTEREST_PARITY_SPLIT_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ledger_jobs_match_reference(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), duck_over(source), sql)


def test_rate_band_problems(spark):
    bands = spark.createDataFrame([
        (1, 0, 499, Decimal("0.01")), (2, 499, 999, Decimal("0.02")), (3, 2000, 1000, Decimal("0.03")),
        (4, None, 10, Decimal("0.01")), (5, 300, 350, None), (6, 5000, 6000, Decimal("0.01"))],
        RATES_SCHEMA)
    got = sorted((r.rate_id, r.other_rate_id or 0, r.problem)
                 for r in I.rate_band_problems(bands).collect())
    assert got == [(1, 2, "overlap"), (1, 5, "overlap"), (3, 0, "inverted"),
                   (4, 0, "incomplete"), (5, 0, "incomplete")]


def test_parity_split_negative_and_null(spark):
    df = spark.createDataFrame([(-3,), (0,), (1,), (2,), (None,)], "customer_id bigint")
    even, odd = I.parity_split(df)
    assert sorted(r[0] for r in even.collect()) == [0, 2]
    assert sorted(r[0] for r in odd.collect()) == [-3, 1]


def test_interest_contract_check_passes(spark, sf001):
    assert I.interest_contract_check_job(spark, sf001).count() == 0


def test_daily_grid_fills_gaps(spark):
    ledger = spark.createDataFrame([
        (1, 1, _d(1), Decimal("10"), "credit"), (2, 1, _d(4), Decimal("5"), "credit"),
        (3, 2, _d(3), Decimal("7"), "credit"), (4, 2, _d(5), Decimal("1"), "credit")], LEDGER_SCHEMA)
    got = sorted((r.customer_id, r.balance_date.day, int(r.balance))
                 for r in L.daily_balance_grid(ledger).collect())
    assert got == [(1, 1, 10), (1, 2, 10), (1, 3, 10), (1, 4, 15), (1, 5, 15),
                   (2, 3, 7), (2, 4, 7), (2, 5, 8)]
    grid = L.customer_day_grid(ledger)
    assert grid.count() == 2 * 5


def test_empty_ledger_gives_empty_spine(spark):
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    assert L.date_spine(empty).count() == 0
    assert L.customer_day_grid(empty).count() == 0


def test_running_balance_windows_after_daily_aggregation(spark, sf001):
    plan = I.running_balance_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("partial_sum")


def test_date_helpers(spark):
    from tessera.functions import add_days, as_date, days_between, today
    row = spark.range(1).select(as_date(F.lit("2024-04-01")).alias("d")).select(
        add_days("d", -1).alias("prev"), days_between(F.col("d"), as_date(F.lit("2024-04-05"))).alias("n"),
        (today() >= F.col("d")).alias("after")).first()
    assert (row.prev, row.n, row.after) == (dt.date(2024, 3, 31), -4, True)


def test_parity_split_writes_both_tables(spark, sf001):
    from tessera.session import job_database
    from tessera.sources.store import read_table
    out = I.interest_parity_split_job(spark, sf001)
    db = job_database(spark, sf001)
    even, odd = read_table(spark, f"{db}.customer_even"), read_table(spark, f"{db}.customer_odd")
    assert even.where(F.col("customer_id") % 2 != 0).count() == 0
    assert odd.where(F.col("customer_id") % 2 == 0).count() == 0
    published = read_table(spark, f"{db}.account_interest")
    assert even.count() + odd.count() == published.where(F.col("customer_id").isNotNull()).count()
    assert out.count() == even.count() + odd.count()
    assert even.columns == odd.columns == ["customer_id", "interest_earned"]


def test_months_add_up_and_statements_follow_each_other(spark, sf001):
    months = I.interest_by_month_job(spark, sf001).groupBy("customer_id").agg(F.sum("interest_earned").alias("by_month"))
    both = months.join(I.tiered_interest_job(spark, sf001), "customer_id", "full")
    off = F.abs(F.coalesce("by_month", F.lit(0)) - F.coalesce("interest_earned", F.lit(0)))
    assert both.where(off > 1e-6 * (1 + F.abs("interest_earned"))).count() == 0
    statements = {}
    for r in I.account_statement_job(spark, sf001).orderBy("customer_id", "month").collect():
        statements.setdefault(r.customer_id, []).append(r)
    for rows in statements.values():
        assert [r.closing_balance for r in rows[:-1]] == [r.opening_balance for r in rows[1:]]
        assert rows[0].opening_balance == 0 and rows[-1].month == dt.date(2024, 3, 1)


def test_backward_days_are_taken_off_their_months(spark, tiers):
    ledger = spark.createDataFrame([(1, 1, dt.date(2024, 3, 3), Decimal("100"), "credit")], LEDGER_SCHEMA)
    matched = L.balance_tier_match(L.balance_intervals(ledger, "2024-01-30"), tiers)
    got = {r.month.month: (r.interval_days, round(r.interest_earned, 6)) for r in L.interest_by_month(matched).collect()}
    assert got == {1: (-2, -2.0), 2: (-29, -29.0), 3: (-2, -2.0)}
    assert L.account_statement(ledger, L.interest_by_month(matched), "2024-01-30").count() == 0
