"""Property tests over small generated inputs, checked against brute force."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.incremental import merge_upsert
from tessera.operators.ordered import global_row_number
from tessera.operators.ranges import band_join

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.one_of(st.none(), st.integers(-3, 6))


@SETTINGS
@given(target=st.lists(st.tuples(keys, st.integers(0, 3)), max_size=12),
       batch=st.dictionaries(st.integers(-3, 6), st.integers(0, 3), max_size=6))
def test_merge_twice_equals_once_and_matches_brute_force(spark, target, batch):
    t = spark.createDataFrame(target, "k bigint, v int")
    b = spark.createDataFrame(list(batch.items()), "k bigint, v int")
    once = merge_upsert(t, b, "k")
    twice = merge_upsert(once, b, "k")
    expect = [(k, batch[k]) if k in batch else (k, v) for k, v in target]
    present = {k for k, _ in target}
    expect += [(k, v) for k, v in batch.items() if k not in present]
    assert Counter(map(tuple, once.collect())) == Counter(expect)
    assert Counter(map(tuple, twice.collect())) == Counter(expect)


bands = st.lists(st.tuples(st.integers(-5, 20), st.integers(0, 10)), min_size=1, max_size=5)
values = st.lists(st.one_of(st.none(), st.decimals(-10, 40, places=2, allow_nan=False)), max_size=10)


@SETTINGS
@given(band_spec=bands, vals=values)
def test_band_join_paths_equal_brute_force(spark, band_spec, vals):
    rows = [(i, lo, lo + width) for i, (lo, width) in enumerate(band_spec)]
    band_df = spark.createDataFrame(rows, "rate_id int, lo bigint, hi bigint")
    value_df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "row_id int, x decimal(12,2)")
    expect = Counter((i, r) for i, v in enumerate(vals) if v is not None
                     for r, lo, hi in rows if lo <= v <= hi)
    for limit in [100, 0]:
        got = band_join(value_df, F.col("x"), band_df, "lo", "hi", max_broadcast=limit)
        assert Counter((r.row_id, r.rate_id) for r in got.collect()) == expect


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.sampled_from(["a", "b", None])), max_size=40),
       parts=st.integers(1, 5))
def test_numbering_is_a_gapless_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k bigint, s string")
    got = global_row_number(df, [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last()],
                            num_partitions=parts).collect()
    assert sorted(r.rn for r in got) == list(range(1, len(rows) + 1))
    ranked = [(r.k is None, r.k or 0, r.s is None, r.s or "") for r in sorted(got, key=lambda r: r.rn)]
    assert ranked == sorted(ranked)
    assert Counter((r.k, r.s) for r in got) == Counter(rows)


def test_bands_over_the_whole_bigint_range(spark):
    least, most = -2**63, 2**63 - 1
    bands = spark.createDataFrame([(1, -1, most), (2, least, most), (3, 5, 5)], "rate_id int, lo bigint, hi bigint")
    values = spark.createDataFrame([(least,), (-1,), (5,), (most,)], "x bigint")
    for limit in [100, 0]:
        got = band_join(values, F.col("x"), bands, "lo", "hi", max_broadcast=limit)
        assert sorted((r.x, r.rate_id) for r in got.collect()) == [
            (least, 2), (-1, 1), (-1, 2), (5, 1), (5, 2), (5, 3), (most, 1), (most, 2)]


def test_decimal_values_between_integer_bands(spark):
    band_df = spark.createDataFrame([(1, 0, 249), (2, 250, 999)], "rate_id int, lo bigint, hi bigint")
    value_df = spark.createDataFrame([(0, Decimal("249.50")), (1, Decimal("249.00"))],
                                     "row_id int, x decimal(12,2)")
    got = band_join(value_df, F.col("x"), band_df, "lo", "hi").collect()
    assert [(r.row_id, r.rate_id) for r in got] == [(1, 1)]


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 50)),
                     max_size=40, unique_by=lambda r: r),
       parts=st.integers(1, 6))
def test_next_in_group_equals_lead(spark, rows, parts):
    from pyspark.sql import Window
    from tessera.operators.ordered import next_in_group
    df = spark.createDataFrame(rows, "g bigint, t bigint")
    got = next_in_group(df, "g", "t", "nxt", num_partitions=parts)
    expect = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("g").orderBy("t")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expect.collect()))
