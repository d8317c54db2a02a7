"""Ledger operators: running balances, holding intervals, rate bands and
time-weighted interest.

Every operator first reduces the ledger to one row per customer and posting
day with a partial (map-side) aggregation.  The per-customer windows that
follow therefore see at most one row per active day, however many postings
a customer has: a customer holding a tenth (or a third) of all postings
still windows over only its ~days rows, so a hot account never becomes a
hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import add_days, as_date, days_between
from tessera.operators.ranges import band_join

BALANCE = "decimal(38,2)"


def _as_date(value) -> Column:
    return value if isinstance(value, Column) else as_date(F.lit(str(value)))


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Net amount per (customer_id, transaction_date).

    Every row counts, repeats included; a NULL amount counts as 0; debits
    add like credits (the type is not read).  Rows with a NULL date are
    ignored; a NULL customer_id forms its own customer.
    """
    return (ledger.where(F.col("transaction_date").isNotNull())
                  .groupBy("customer_id", "transaction_date")
                  .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")))
                        .alias("day_total")))


def _customer_days() -> Window:
    return Window.partitionBy("customer_id").orderBy("transaction_date")


def running_balance(ledger: DataFrame) -> DataFrame:
    """End-of-day cumulative balance per customer and posting day.

    Columns: customer_id, transaction_date, running_total decimal(38,2).
    """
    cumulative = _customer_days().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily_totals(ledger)
            .select("customer_id", "transaction_date",
                    F.sum("day_total").over(cumulative).cast(BALANCE).alias("running_total")))


def balance_intervals(ledger: DataFrame, period_end) -> DataFrame:
    """Each end-of-day balance as an interval up to the customer's next
    posting day, or ``period_end`` (exclusive) after the last one.

    Adds next_transaction_date and difference_days (int).  A posting dated
    after ``period_end`` gets a negative day count; nothing is clamped.
    The running sum and the next date share one window, so one shuffle.
    """
    w = _customer_days()
    cumulative = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = F.coalesce(F.lead("transaction_date", 1).over(w), _as_date(period_end))
    return (daily_totals(ledger)
            .select("customer_id", "transaction_date",
                    F.sum("day_total").over(cumulative).cast(BALANCE).alias("running_total"),
                    nxt.alias("next_transaction_date"))
            .withColumn("difference_days",
                        days_between("next_transaction_date", "transaction_date")))


def balance_tier_match(intervals: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the rate band whose inclusive integer bounds contain the exact
    decimal balance; an interval in no band is dropped."""
    bands = rates.select("rate_id", "min_balance", "max_balance", "interest_rate")
    joined = band_join(intervals, F.col("running_total"), bands, "min_balance", "max_balance")
    return joined.select("customer_id", "transaction_date", "running_total",
                         "next_transaction_date", "difference_days", "rate_id", "interest_rate")


def untiered_intervals(intervals: DataFrame, rates: DataFrame) -> DataFrame:
    """Intervals whose balance lies in no band, so they earn nothing."""
    bands = rates.select("min_balance", "max_balance")
    return band_join(intervals, F.col("running_total"), bands, "min_balance", "max_balance",
                     how="left_anti")


def _interest(c_balance: str = "running_total") -> Column:
    # Exact decimal product; the rate is per day, applies to the whole
    # balance and does not compound.
    return F.col(c_balance) * F.col("difference_days") * F.col("interest_rate")


def tiered_interest(matched: DataFrame) -> DataFrame:
    """Time-weighted interest per customer: customer_id, interest_earned
    (summed exactly in decimals, returned as double)."""
    return (matched.groupBy("customer_id")
                   .agg(F.sum(_interest()).cast("double").alias("interest_earned")))


def interest_difference(reported: DataFrame, corrected: DataFrame) -> DataFrame:
    """Interest per customer from two sets of matched intervals, and by how
    much the second is greater: customer_id, interest_reported,
    interest_corrected, difference.  A customer missing in one earns 0 there."""
    both = (reported.withColumn("is_corrected", F.lit(False))
                    .unionByName(corrected.withColumn("is_corrected", F.lit(True))))
    before, after = (F.coalesce(F.sum(F.when(F.col("is_corrected") == which, _interest())), F.lit(0))
                     for which in (False, True))
    return both.groupBy("customer_id").agg(
        before.cast("double").alias("interest_reported"), after.cast("double").alias("interest_corrected"),
        (after - before).cast("double").alias("difference"))


def interest_by_tier(matched: DataFrame) -> DataFrame:
    """Interest and days held per (customer_id, rate_id)."""
    return (matched.groupBy("customer_id", "rate_id")
                   .agg(F.sum("difference_days").cast("bigint").alias("interval_days"),
                        F.sum(_interest()).cast("double").alias("interest_earned")))


def _month(day: Column | str) -> Column:
    return F.trunc(day, "MM")


def interest_by_month(matched: DataFrame) -> DataFrame:
    """Interest and days held per customer and calendar month: customer_id,
    month (its first day), interval_days, interest_earned.

    An interval is cut at month boundaries, so it gives one row per month that
    it touches.  One that runs backwards, after a posting behind the period
    end, takes its days off the months that it spans.
    """
    backwards = F.col("next_transaction_date") < F.col("transaction_date")
    spans = matched.select(
        "customer_id", "running_total", "interest_rate", F.when(backwards, -1).otherwise(1).alias("sign"),
        F.least("transaction_date", "next_transaction_date").alias("first"),
        F.greatest("transaction_date", "next_transaction_date").alias("behind"))
    months = F.sequence(_month("first"), _month(add_days("behind", -1)), F.expr("INTERVAL 1 MONTH"))
    parts = spans.where("first < behind").withColumn("month", F.explode(months))
    days = days_between(F.least("behind", F.add_months("month", 1)), F.greatest("first", "month"))
    return (parts.withColumn("difference_days", F.col("sign") * days)
                 .groupBy("customer_id", "month")
                 .agg(F.sum("difference_days").cast("bigint").alias("interval_days"),
                      F.sum(_interest()).cast("double").alias("interest_earned")))


def account_statement(ledger: DataFrame, monthly_interest: DataFrame, period_end) -> DataFrame:
    """Opening balance, postings, closing balance and interest of every
    customer for every month from the first posting to the last month before
    ``period_end``.

    Postings are added up by month before the customers' windows see them, and
    a month without postings repeats the balance before it.  A customer whose
    first posting is later has no statement.
    """
    last_month = _month(add_days(_as_date(period_end), -1))
    posted = (ledger.withColumn("month", _month("transaction_date")).where(F.col("month") <= last_month)
                    .groupBy("customer_id", "month")
                    .agg(F.sum(F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))).cast(BALANCE).alias("amount"),
                         F.count(F.lit(1)).alias("n")))
    months = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(months), -1), last_month)
    closing = F.sum("amount").over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(BALANCE)
    dense = (posted.select("*", closing.alias("closing"), until.alias("until"), F.col("month").alias("first"))
                   .withColumn("month", F.explode(F.sequence("first", "until", F.expr("INTERVAL 1 MONTH")))))
    active = F.col("month") == F.col("first")
    amount = F.when(active, F.col("amount")).otherwise(F.lit(0)).cast(BALANCE)
    earned = monthly_interest.select(F.col("customer_id").alias("__c"), F.col("month").alias("__m"), "interest_earned")
    same = F.col("customer_id").eqNullSafe(F.col("__c")) & (F.col("month") == F.col("__m"))
    return dense.join(earned, same, "left").select(
        "customer_id", "month", (F.col("closing") - amount).cast(BALANCE).alias("opening_balance"),
        amount.alias("posted_amount"), F.when(active, F.col("n")).otherwise(F.lit(0)).alias("n_postings"),
        F.col("closing").alias("closing_balance"), F.coalesce("interest_earned", F.lit(0.0)).alias("interest_earned"))


def date_bounds(ledger: DataFrame) -> tuple[Column, Column]:
    """First and last transaction date, from one scalar subquery."""
    bounds = ledger.agg(F.struct(F.min("transaction_date").alias("lo"),
                                 F.max("transaction_date").alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def date_spine(ledger: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last transaction date,
    both included; NULL dates are ignored and an empty ledger gives no rows.

    One aggregate row expanded by ``sequence``: the spine has one row per
    day, so its size is bounded by the date range, not by the ledger.
    """
    bounds = ledger.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"))
    return (bounds.where(F.col("lo").isNotNull())
                  .select(F.explode(F.sequence("lo", "hi")).alias("transaction_date")))


def customer_day_grid(ledger: DataFrame) -> DataFrame:
    """Every distinct customer (NULL counted once) paired with every spine day.

    Each customer row expands to the spine by ``sequence`` over the ledger's
    scalar date bounds; no cross join, and the expansion runs in parallel
    over the distinct customers.
    """
    lo, hi = date_bounds(ledger)
    customers = ledger.select("customer_id").distinct()
    return (customers.where(lo.isNotNull())
                     .select("customer_id", F.explode(F.sequence(lo, hi)).alias("transaction_date")))


def daily_balance_grid(ledger: DataFrame) -> DataFrame:
    """Dense daily balance: for every spine day from a customer's first
    posting on, the balance at the latest posting day on or before it.

    Each running-balance row expands to the days until the customer's next
    posting day (or through the ledger's last date), so the work is one
    window over daily totals plus a per-row ``sequence``.
    """
    _, hi = date_bounds(ledger)
    w = _customer_days()
    cumulative = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_day = F.coalesce(add_days(F.lead("transaction_date", 1).over(w), -1), hi)
    spans = (daily_totals(ledger)
             .select("customer_id", "transaction_date",
                     F.sum("day_total").over(cumulative).cast(BALANCE).alias("balance"),
                     last_day.alias("last_day")))
    return spans.select("customer_id",
                        F.explode(F.sequence("transaction_date", "last_day")).alias("balance_date"),
                        "balance")
