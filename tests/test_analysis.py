"""Sales analysis, profiles, restated interest and the audit of column tags."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.profile import profile_columns
from tessera.operators.tags import personal_data
from tessera.plans import interest, pii, profiles, sales
from tessera.session import job_database
from tessera.sources import schemas
from tessera.sources.tables import read_source

from .conftest import assert_same_rows, bag, duck_over

JOBS = {
    "customer_order_retention": (sales.customer_order_retention_job, sales.CUSTOMER_ORDER_RETENTION_SQL),
    "parts_ordered_together": (sales.parts_ordered_together_job, sales.PARTS_ORDERED_TOGETHER_SQL),
    "customer_profile": (profiles.customer_profile_job, profiles.CUSTOMER_PROFILE_SQL),
    "source_profile": (profiles.source_profile_job, profiles.SOURCE_PROFILE_SQL),
    "interest_restatement": (interest.interest_restatement_job, interest.INTEREST_RESTATEMENT_SQL),
    "pii_tag_audit": (pii.pii_tag_audit_job, pii.PII_TAG_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, request, name, folder):
    job, sql = JOBS[name]
    source_dir = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, source_dir), duck_over(source_dir), sql)


ORDERS = "order_key bigint, customer_key bigint, order_date date, gross_item_sales_amount double"


def test_retention_counts_silent_months_and_every_order(spark):
    orders = spark.createDataFrame([
        (1, 7, dt.date(2024, 1, 31), 10.1), (2, 7, dt.date(2024, 4, 1), 0.2), (3, 7, dt.date(2024, 4, 2), None),
        (4, 8, dt.date(2024, 1, 1), None), (5, 9, dt.date(2024, 3, 1), 5.0),
        (6, None, dt.date(2023, 1, 1), 1.0), (7, 9, None, 1.0)], ORDERS)
    rows = {(r.cohort_month.month, r.months_since_first): tuple(r)[2:] for r in sales.order_retention(orders).collect()}
    assert rows == {(1, 0): (2, 2, 2, 10.1), (1, 1): (2, 0, 0, 0.0), (1, 2): (2, 0, 0, 0.0), (1, 3): (2, 1, 2, 0.2),
                    (3, 0): (1, 1, 1, 5.0), (3, 1): (1, 0, 0, 0.0)}
    assert sales.order_retention(orders.limit(0)).count() == 0


def test_part_pairs_count_orders_not_lines(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,), (4,)], "o_orderkey bigint")
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 6), (2, 5), (3, 6), (4, 7), (4, None), (9, 5), (9, 7)],
                                  "l_orderkey bigint, l_partkey bigint")
    assert [tuple(r) for r in sales.parts_ordered_together(orders, lines).collect()] == [(5, 6, 2, 2 * 4 / (2 * 3))]


def test_part_pairs_are_dealt_out_by_their_number(spark):
    orders = spark.range(30).withColumnRenamed("id", "o_orderkey")
    # 1,200 lines, but 23,400 different pairs
    lines = orders.join(spark.range(40)).select(
        F.col("o_orderkey").alias("l_orderkey"), (F.col("o_orderkey") * 100 + F.col("id")).alias("l_partkey"))
    pairs = sales.parts_ordered_together(orders, lines, share=500)
    in_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 30 * 40 * 39 // 2 and max(in_task) < 1000


def test_profile_of_odd_values_and_of_an_empty_table(spark):
    rows = [(0.0, "A "), (-0.0, "a"), (math.nan, ""), (math.nan, None), (math.nan, "\u00e9"), (None, "e\u0301")]
    odd = spark.createDataFrame(rows, "Number double, word string")
    got = {(r.table_name, r.column_name): tuple(r)[2:]
           for r in profile_columns({"T": odd, "none": odd.limit(0)}).collect()}
    assert got == {("t", "number"): (6, 1, 2, None, 3), ("t", "word"): (6, 1, 5, 4, 1),
                   ("none", "number"): (0, 0, 0, None, 0), ("none", "word"): (0, 0, 0, 0, 0)}


def test_current_version_breaks_ties(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    feed = spark.createDataFrame([
        (1, "old", day(1), day(5)), (1, "loaded later", day(5), None), (1, "updated", day(5), day(5)),
        (2, "late load", day(9), day(3)), (2, "newer", day(1), day(4))],
        "k bigint, v string, load_dt timestamp_ntz, update_dt timestamp_ntz")
    got = profiles.current_version(feed.unionAll(feed), "k", [("k", "key"), ("v", "value")])
    assert sorted(tuple(r) for r in got.collect()) == [(1, "updated"), (2, "newer")]


def test_profile_keeps_every_customer_once(spark, odd):
    feed = read_source(spark, odd, "customer_data")
    got = profiles.customer_profile_job(spark, odd)
    assert got.count() == feed.select("c_customer_sk").distinct().count() == got.select("customer_sk").distinct().count()


def test_repaired_ledger(spark):
    on = dt.date(2024, 3, 1)
    rows = [(1, 1, on, Decimal(10), " Credit"), (1, 1, on, Decimal(10), " Credit"), (2, 1, on, Decimal(3), "DEBIT "),
            (3, 1, on, Decimal(-3), "debit"), (4, 1, on, None, "debit"), (5, 1, on, Decimal(1), None),
            (6, 1, on, Decimal(1), "fee"), (7, 1, dt.date(2024, 4, 1), Decimal(1), "credit"),
            (7, 1, dt.date(2024, 4, 1), Decimal(1), "credit"), (8, 1, None, Decimal(1), "credit")]
    good, aside = interest.repaired_ledger(spark.createDataFrame(rows, schemas.TRANSACTION_DATA))
    assert sorted((r.transaction_id, r.amount) for r in good.collect()) == [(1, 10), (2, -3), (3, 3), (4, None)]
    assert sorted((r.transaction_id, r.reason) for r in aside.collect()) == [
        (5, "type"), (6, "type"), (7, "after the period"), (8, "no date")]


def test_restated_interest_ignores_repeated_deliveries_and_keeps_a_quarantine(spark, sf001):
    ledger, rates = read_source(spark, sf001, "transaction_data"), read_source(spark, sf001, "interest_rates")

    def corrected(postings):
        good, _ = interest.repaired_ledger(postings)
        intervals = interest.L.balance_intervals(good, interest.PERIOD_END)
        return bag(interest.L.tiered_interest(interest.L.balance_tier_match(intervals, rates)).collect())

    assert corrected(ledger) == corrected(ledger.unionAll(ledger.where("customer_id % 3 = 0")))
    interest.interest_restatement_job(spark, sf001)
    stored = spark.table(f"{job_database(spark, sf001)}.ledger_quarantine")
    late = ledger.where(F.col("transaction_date") >= interest.PERIOD_END).select("transaction_id").distinct()
    assert late.join(stored, "transaction_id", "left_anti").count() == 0 < stored.where("reason = 'type'").count()


# Made-up values for the test.
PERSONAL = {
    "email": ["a@b.c", " x.y@sub.example.org ", "a@..b"],
    "card": ["4000 0000-0000 0002", "4000000000000002"],
    "government_id": ["123-45-6789"],
    "phone": ["(555) 010-0000", "+1 555.010.0000 ext 12", "5550100000"],
    None: ["a@b", "a@.b", "a@b.", "a@b@c.d", "a b@c.d", "@b.c", "a@b.c\n", "123-456-789", "555010000", "555010000012",
           "5550100000 ext", "5550100000x1", "", "400000000000000"],
}


def test_forms_of_personal_data(spark):
    for kind, values in PERSONAL.items():
        for value in values:
            df = spark.createDataFrame([(1, value), (2, None), (3, value)], "id bigint, Value string")
            got = [tuple(r) for r in personal_data(df).collect()]
            assert got == ([("value", kind, 2, 2)] if kind else []), value
    assert personal_data(spark.range(3)).count() == 0
