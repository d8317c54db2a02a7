"""Streams with upserted per-key tables: arrival order, batches, restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tessera.plans.customers import CUSTOMER_CHANGE_STREAM_SQL
from tessera.streaming import upserted as U

from .conftest import assert_same_rows, bag, duck_over
from .test_customers import FEED_SCHEMA, cust

LEDGER_SCHEMA = ("transaction_id bigint, customer_id bigint, transaction_date date, "
                 "amount decimal(18,2), transaction_type string")


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ledger_stream_batches_and_restart(spark, scratch, table_name, new_folder):
    src = new_folder("ledger_src")
    table, ckpt = table_name("balances"), new_folder("ckpt")
    d = dt.date(2024, 1, 1)
    _drop(spark, [(1, 1, d, Decimal("10.00"), "credit"), (2, 2, d, None, None)], LEDGER_SCHEMA, src, "a")
    _drop(spark, [(3, 1, d + dt.timedelta(3), Decimal("-4.50"), "debit")], LEDGER_SCHEMA, src, "b")
    U.ledger_balance_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    # a stop, new input, and a restart from the same checkpoint
    _drop(spark, [(1, 1, d, Decimal("10.00"), "credit"), (4, None, d, Decimal("1.00"), "x")],
          LEDGER_SCHEMA, src, "c")
    got = U.ledger_balance_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    rows = {r.customer_id: (r.balance, r.n_transactions, r.last_transaction_date) for r in got.collect()}
    assert rows == {1: (Decimal("15.50"), 3, d + dt.timedelta(3)), 2: (Decimal("0.00"), 1, d),
                    None: (Decimal("1.00"), 1, d)}
    again = U.ledger_balance_stream(spark, f"{src}/*", table, ckpt)
    assert bag(again.collect()) == bag(got.collect())


def test_customer_stream_ignores_late_older_rows(spark, table_name, new_folder):
    src = new_folder("cust_src")
    table, ckpt = table_name("latest"), new_folder("ckpt")
    _drop(spark, [cust(1, "new", "2024-01-01 00:00:00", "2024-01-09 00:00:00")], FEED_SCHEMA, src, "a")
    _drop(spark, [cust(1, "old", "2024-01-01 00:00:00"), cust(2, "b", "2024-01-02 00:00:00")],
          FEED_SCHEMA, src, "b")
    got = U.customer_change_stream(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    assert sorted((r.customer_sk, r.first_name) for r in got.collect()) == [(1, "new"), (2, "b")]


def test_customer_stream_matches_reference(spark, sf001):
    assert_same_rows(U.customer_change_stream_job(spark, sf001), duck_over(sf001),
                     CUSTOMER_CHANGE_STREAM_SQL)
    assert_same_rows(U.ledger_balance_stream_job(spark, sf001), duck_over(sf001),
                     U.LEDGER_BALANCE_STREAM_SQL)
