"""Session sizing."""

from __future__ import annotations

from tessera.session import MB, job_warehouse, scale_conf


def test_scale_conf_grows_with_input():
    small = scale_conf(10 * MB, 8)
    big = scale_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 * 1024 // 128
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "128m"


def test_job_warehouse_is_keyed_by_source(spark):
    a, b = job_warehouse(spark, "/data/a"), job_warehouse(spark, "/data/b")
    assert a != b and a == job_warehouse(spark, "/data/a/")
    assert job_warehouse(spark, "s3a://bucket/x") != job_warehouse(spark, "s3a://bucket/y")


def test_command_line_lists_jobs():
    import os
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "tessera", "list"], cwd=repo, capture_output=True,
                         text=True, timeout=120)
    assert out.returncode == 0
    assert {"fct_orders", "account_interest", "order_mart_test_run"} <= set(out.stdout.split())
