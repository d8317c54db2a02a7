"""Stored tables, seeds, the landing stage and the append log."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import staging as S
from tessera.sources import schemas
from tessera.sources.store import (
    TableNotFound,
    append_table,
    read_table,
    replace_table,
    table_exists,
)
from tessera.sources.tables import read_source

from .conftest import assert_same_rows, duck_over


def test_replace_append_and_missing(spark, table_name):
    table = table_name("t")
    with pytest.raises(TableNotFound):
        read_table(spark, table)
    replace_table(spark.createDataFrame([(1,)], "a int"), table)
    append_table(spark.createDataFrame([(2,)], "a int"), table)
    assert sorted(r.a for r in read_table(spark, table).collect()) == [1, 2]
    replace_table(read_table(spark, table).where("a > 1"), table)
    assert [r.a for r in read_table(spark, table).collect()] == [2]


def test_failed_write_leaves_old_table(spark, table_name):
    table = table_name("t")
    replace_table(spark.createDataFrame([(1,)], "a int"), table)
    failing = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom")))
                                      .otherwise(F.col("id")).cast("int").alias("a"))
    with pytest.raises(Exception):
        replace_table(failing, table)
    assert [r.a for r in read_table(spark, table).collect()] == [1]


def test_empty_table_keeps_schema_and_metadata(spark, table_name):
    table = table_name("t")
    schema = T.StructType([T.StructField("a", T.LongType(), True, {"tag": "X"})])
    replace_table(spark.createDataFrame([], schema), table)
    back = read_table(spark, table)
    assert back.count() == 0 and back.schema["a"].metadata == {"tag": "X"}


def test_stage_reset_twice_and_create(spark, sf001, table_name):
    table = table_name("stage")
    replace_table(read_source(spark, sf001, "stage_customer"), table)
    first = S.reset_stage(spark, table).first().mark
    assert first == duck_over(sf001).execute(
        "SELECT max(load_dt) FROM stage_customer").fetchone()[0]
    assert S.reset_stage(spark, table).first().mark.year == 1900
    fresh = table_name("absent")
    assert S.reset_stage(spark, fresh).first().mark.year == 1900
    assert table_exists(spark, fresh)
    assert read_table(spark, fresh).columns == [*S.STAGE_TEXT_COLUMNS, "load_dt"]


def test_stage_validate_counts_code_points(spark, table_name):
    wide = "é" * 200  # 200 code points, 400 bytes: fits
    rows = [(wide, "n", "s", "c", "st", None), ("1", "x" * 257, "s", "c", "y" * 300, None),
            (None, None, None, None, "z" * 257, None), (" 1 ", "ok", "s", "c", "st", None)]
    landing = spark.createDataFrame(rows, schemas.STAGE_CUSTOMER)
    got = S.validate_stage(spark, landing, table_name("stage"), table_name("q"))
    assert sorted(r.reason for r in got.collect()) == ["customername", "state"]


def test_stage_validate_matches_reference(spark, sf001):
    assert_same_rows(S.stage_customer_validate_job(spark, sf001), duck_over(sf001),
                     S.STAGE_CUSTOMER_VALIDATE_SQL)


def test_run_log_appends(spark, table_name):
    source = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    table = table_name("log")
    S.append_run_log(spark, source, table)
    got = [r[0] for r in S.append_run_log(spark, source, table).collect()]
    assert sorted(got) == ["False"] * 3 + ["True"] * 3
    again = S.append_run_log(spark, source, table, full_refresh=True).collect()
    assert [r[0] for r in again] == ["False"] * 3


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_replace_from_pandas(spark, table_name):
    import pandas as pd
    from tessera.sources.store import replace_table_from
    table = table_name("pandas")
    replace_table_from(spark, pd.DataFrame({"a": [1, 2], "b": ["x", None]}), table)
    assert sorted((r.a, r.b) for r in read_table(spark, table).collect()) == [(1, "x"), (2, None)]


def test_superseded_rows_are_removed_on_request(spark, table_name):
    from tessera.sources.store import remove_superseded, table_folder
    table, folders = table_name("old"), []
    for k in range(4):
        replace_table(spark.createDataFrame([(k,)], "a int"), table)
        folders.append(table_folder(spark, table).removeprefix("file:"))
    remove_superseded(spark, table, keep=1)
    assert [os.path.isdir(f) for f in folders] == [False, False, True, True]
    assert [r.a for r in read_table(spark, table).collect()] == [3]


def test_replacing_with_other_columns(spark, table_name):
    table = table_name("columns")
    replace_table(spark.createDataFrame([(1,)], "a int"), table)
    replace_table(spark.createDataFrame([("x", 2)], "b string, a int"), table)
    assert [tuple(r) for r in read_table(spark, table).collect()] == [("x", 2)]


def test_created_stage_refuses_long_texts(spark, table_name):
    table = table_name("stage_lengths")
    S.reset_stage(spark, table)
    row = lambda n: spark.createDataFrame([("1", "x" * n, "s", "c", "st", None)], schemas.STAGE_CUSTOMER)
    append_table(row(256), table)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        append_table(row(257), table)
    assert read_table(spark, table).count() == 1


def test_stage_validate_appends_batches(spark, table_name):
    # Made-up landing rows for the test.
    rows = [("1", "n", "s", "c", "st", None), ("2", "x" * 300, "s", "c", "st", None)]
    landing = spark.createDataFrame(rows, schemas.STAGE_CUSTOMER)
    stage, quarantine = table_name("stage_app"), table_name("q_app")
    S.validate_stage(spark, landing, stage, quarantine, append=True)
    S.validate_stage(spark, landing, stage, quarantine, append=True)
    assert read_table(spark, stage).count() == 2 and read_table(spark, quarantine).count() == 2


def test_refreshed_stage_takes_newer_rows_that_fit(spark, table_name):
    # Made-up landing rows for the test.
    row = lambda name, day: ("1", name, " ", "c", "st", day and dt.datetime(2024, 2, day))
    feed = spark.createDataFrame([row("old", 1), row("é" * 256, 3), row("x" * 256 + " ", 4), row("none", None),
                                  row("new", 3), row("new", 3)], schemas.STAGE_CUSTOMER)
    stage, quarantine = table_name("stage_next"), table_name("q_next")
    S.validate_stage(spark, feed.where("customername = 'old'"), stage, quarantine)
    got = S.refresh_stage(spark, feed, stage, quarantine)
    assert sorted(r.customername for r in got.collect()) == ["new", "new", "é" * 256]
    assert [r.reason for r in read_table(spark, quarantine).collect()] == ["customername"]
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.createDataFrame([row("y" * 257, 9)], schemas.STAGE_CUSTOMER).write.insertInto(stage)
    assert S.refresh_stage(spark, feed, stage, quarantine).count() == 0
