"""Plan checks: every lazily built job stays in the JVM (no Python UDF) and
never falls back to a Cartesian product."""

from __future__ import annotations

import pytest

from tessera.plans import customers as C
from tessera.plans import interest as I
from tessera.plans import order_quality as Q
from tessera.plans import orders as O

JOBS = [
    O.stg_line_items_job, O.order_items_job, O.order_items_summary_job,
    Q.check_orders_key_unique_job, Q.check_lineitem_orders_relationship_job,
    Q.check_fct_orders_relationship_job, Q.check_fct_orders_status_values_job,
    I.running_balance_job, I.balance_intervals_job, I.balance_tier_match_job,
    I.tiered_interest_job, I.interest_by_tier_job, I.ledger_untiered_balances_job,
    I.ledger_date_spine_job, I.customer_day_grid_job, I.daily_balance_grid_job,
    I.rate_band_check_job, I.ledger_customer_check_job, I.adjustment_customer_check_job,
    C.customer_batch_key_check_job, C.address_orphan_check_job, C.customer_high_watermark_job,
]

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_is_jvm_only(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan]


def test_band_join_broadcasts_only_the_bands(spark, sf001):
    plan = I.balance_tier_match_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    nested = plan[plan.index("BroadcastNestedLoopJoin"):]
    assert "BroadcastExchange" in nested
    broadcast_side = nested[nested.index("BroadcastExchange"):]
    assert "interest_rates" in broadcast_side and "transaction_data" not in broadcast_side
