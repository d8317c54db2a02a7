"""Jobs give the same rows when a task fails and is retried.

Runs in a separate process whose local master allows task retries; a
Python function injected only by this test fails the first attempt of one
task (the failure is made up for the test).
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent('''
    import sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import functions as F
    from tessera.session import build_session
    from tessera.operators.ordered import global_row_number
    from tessera.sources.store import read_table, replace_table

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = build_session(master="local[4,3]", conf={
        "spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": scratch + "/wh"})
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(scratch + "/ckpt")

    @F.udf("long")
    def flaky(x):
        ctx = TaskContext.get()
        if ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            raise RuntimeError("injected failure of a first task attempt")
        return x

    n = 20000
    df = spark.range(0, n, numPartitions=4).withColumn("k", flaky(F.col("id") % 97))
    got = global_row_number(df, [F.col("k"), F.col("id")]).collect()
    ranked = [(r.k, r.id) for r in sorted(got, key=lambda r: r.rn)]
    assert sorted(r.rn for r in got) == list(range(1, n + 1)), "numbering has gaps"
    assert ranked == sorted(ranked), "numbering out of order"

    table = "default.t"
    replace_table(df, table)
    back = read_table(spark, table)
    assert back.count() == n and back.select("id").distinct().count() == n, "write lost or doubled rows"
    print("ok")
''')


def test_numbering_and_writes_survive_task_retries():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0 and done.stdout.strip().endswith("ok"), done.stderr[-2000:]
