"""PII publishing: numbering, tags, masking, deletes and clustering."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import mask_text
from tessera.operators.ordered import global_row_number
from tessera.operators.tags import column_tags, masked, resolve_column_tags
from tessera.plans import pii as P
from tessera.sources.store import read_table, replace_table, table_folder
from tessera.sources.tables import read_source

from .conftest import assert_same_rows, bag, duck_over

TAG_SCHEMA = "object_database string, object_schema string, object_name string, column_name string, tag_name string"


def test_mask_classes_per_code_point(spark):
    # Made-up e-mail and text for the test.
    df = spark.createDataFrame([("Ab1@x.io",), ("Éß 9٣ \U0001D400z-",), (None,)], "s string")
    got = [r[0] for r in df.select(mask_text("s")).collect()]
    assert got == ["Xxn@x.xx", "Xx nn Xx-", None]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_number_is_gapless_for_any_split(spark, parts):
    rows = [(None, "z"), (3, "a"), (3, "a"), (3, None), (1, "b"), (2, "c")] * 5 + [(7, "q")] * 40
    df = spark.createDataFrame(rows, "k bigint, s string").repartition(parts)
    got = global_row_number(df, [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last()],
                            num_partitions=parts).collect()
    assert sorted(r.rn for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.s) for r in sorted(got, key=lambda r: r.rn)]
    key = [(k is None, k or 0, s is None, s or "") for k, s in ordered]
    assert key == sorted(key)


def test_row_number_matches_reference(spark, sf001):
    assert_same_rows(P.customer_row_number_job(spark, sf001), duck_over(sf001),
                     P.CUSTOMER_ROW_NUMBER_SQL)


def test_resolve_tags_stored_wins_and_greatest(spark):
    refs = spark.createDataFrame([
        ("DB", "S", "T", "EMAIL", "B_TAG"), ("DB", "S", "T", "EMAIL", "A_TAG"),
        ("DB", "S", "T", "EMAIL", "B_TAG"), ("db", "S", "T", "PHONE", "X"),
        ("DB", "OTHER", "T", "PHONE", "Y")], TAG_SCHEMA)
    got = sorted(tuple(r) for r in resolve_column_tags(refs, "db", "s", "t", {"PHONE": "C"}).collect())
    assert got == [("EMAIL", "B_TAG", "stored")]
    fallback = sorted(tuple(r) for r in resolve_column_tags(refs, "db", "s", "none", {"PHONE": "C"}).collect())
    assert fallback == [("PHONE", "C", "config")]


def test_resolve_tags_matches_reference(spark, sf001):
    assert_same_rows(P.resolve_column_tags_job(spark, sf001), duck_over(sf001),
                     P.RESOLVE_COLUMN_TAGS_SQL)


def test_tagged_publish_keeps_tags_across_rebuilds(spark, sf001):
    first = P.customer_tagged_publish_job(spark, sf001)
    assert column_tags(first) == {"email": "PII_POLICY_TAG_PROD"}
    again = P.customer_tagged_publish_job(spark, sf001)
    assert column_tags(again) == {"email": "PII_POLICY_TAG_PROD"}
    assert again.count() == read_source(spark, sf001, "customer_contact").count()


def test_pii_publish_tags_contract_and_deletes(spark, sf001, table_name):
    detail = table_name("detail")
    replace_table(read_source(spark, sf001, "customer_detail"), detail)
    out = P.publish_customer_pii(spark, read_source(spark, sf001, "customer_contact")
                                 .select(*P.CONTACT_COLUMNS), read_source(spark, sf001, "tag_references"),
                                 table_name("pii"), detail_table=detail)
    assert column_tags(out) == {"contactnumber": "PII_POLICY_TAG_PROD", "email": "PII_POLICY_TAG_PROD"}
    assert P.pii_contract_check_job(spark, sf001).count() == 0
    left = read_table(spark, detail)
    assert left.where(F.col("customerid").isin(P.DELETE_BEFORE_PUBLISH + P.DELETE_AFTER_PUBLISH)).count() == 0
    assert_same_rows(out, duck_over(sf001), P.CUSTOMER_ROW_NUMBER_SQL)


def test_keyed_delete_keeps_null_and_is_repeatable(spark, table_name):
    table = table_name("del")
    replace_table(spark.createDataFrame([(1,), (2,), (19,), (None,)], "customerid bigint"), table)
    P.keyed_delete(spark, table, "customerid", [1])
    once = P.keyed_delete(spark, table, "customerid", [19]).collect()
    again = P.keyed_delete(spark, table, "customerid", [19]).collect()
    assert bag(once) == bag(again) == bag([(2,), (None,)])


def test_keyed_delete_writes_only_when_a_row_goes(spark, table_name):
    table = table_name("detail")
    replace_table(spark.createDataFrame([(1,), (None,)], "customerid bigint"), table)
    folder = table_folder(spark, table)
    assert P.keyed_delete(spark, table, "customerid", [19]).count() == 2 and table_folder(spark, table) == folder
    assert P.keyed_delete(spark, table, "customerid", [1]).count() == 1 and table_folder(spark, table) != folder
    assert all(".zstd." in name for name in spark.table(table).inputFiles())


def test_masked_views(spark, sf001):
    con = duck_over(sf001)
    assert_same_rows(P.customer_masked_view_job(spark, sf001), con, P.CUSTOMER_MASKED_VIEW_SQL)
    assert_same_rows(P.customer_detail_masked_view_job(spark, sf001), con,
                     P.CUSTOMER_DETAIL_MASKED_VIEW_SQL)
    from tessera.session import job_database
    later = spark.newSession().table(f"{job_database(spark, sf001)}.customer_masked_view")
    assert_same_rows(later, con, P.CUSTOMER_MASKED_VIEW_SQL)
    raw = spark.createDataFrame([("Ab1@x.io", 5)], "email string, n int")
    assert masked(raw, ["email", "n"], "PII_READER", P.ALLOWED_ROLES).first() == ("Ab1@x.io", 5)
    assert tuple(masked(raw, ["email", "n"], "ANALYST", P.ALLOWED_ROLES).first()) == ("Xxn@x.xx", None)


def _file_ranges(spark, table, column):
    segment = table_folder(spark, table).removeprefix("file:")
    ranges = []
    for f in sorted(glob.glob(f"{segment}/part-*.parquet")):
        ids = [i for i in pq.read_table(f).column(column).to_pylist() if i is not None]
        if ids:
            assert ids == sorted(ids)
            ranges.append((ids[0], ids[-1]))
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    return ranges


def test_clustered_files_cover_disjoint_ranges(spark, sf001, table_name):
    from tessera.session import job_database
    from tessera.sources.store import clustered
    P.customer_clustered_publish_job(spark, sf001)
    assert _file_ranges(spark, f"{job_database(spark, sf001)}.customer_clustered_publish",
                        "customerid")
    table = table_name("clustered")
    replace_table(clustered(read_source(spark, sf001, "customer_contact"), ["customerid"], 4), table)
    assert len(_file_ranges(spark, table, "customerid")) == 4


def test_detail_publish_matches_reference(spark, sf001):
    assert_same_rows(P.customer_detail_publish_job(spark, sf001), duck_over(sf001),
                     P.CUSTOMER_DETAIL_PUBLISH_SQL)


def test_large_tables_are_numbered_without_one_task(spark, sf001):
    contacts = read_source(spark, sf001, "customer_contact")
    numbered = global_row_number(contacts, [F.col("customerid")])
    assert numbered.rdd.getNumPartitions() > 1
    assert sorted(r.rn for r in numbered.select("rn").collect()) == list(range(1, contacts.count() + 1))


def _largest_share(df) -> float:
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_ordered_operators_spread_a_hot_key(spark):
    from tessera.operators.ordered import _range_placed
    hot = [(1, "same")] * 3000
    rest = [(k, f"v{k}") for k in range(2, 6002)]
    df = spark.createDataFrame(hot + rest, "k bigint, s string")
    salted = df.withColumn("__salt", F.monotonically_increasing_id())
    placed = _range_placed(salted, [F.col("k"), F.col("s"), F.col("__salt")], 8)
    # a third of the rows are exact copies of one key, yet no partition
    # holds much more than its eighth
    assert _largest_share(placed) < 0.2
    versions = spark.createDataFrame([(7, i) for i in range(3000)] + [(k, 0) for k in range(6000)],
                                     "g bigint, t bigint")
    assert _largest_share(_range_placed(versions, [F.col("g"), F.col("t")], 8)) < 0.2


def _scanned_rows(df) -> int:
    df.collect()
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


def test_clustering_lets_id_lookups_skip_files(spark, sf001, table_name):
    from tessera.sources.store import clustered
    contacts = read_source(spark, sf001, "customer_contact")
    total = contacts.count()
    # an id in the middle of the range: every unclustered file's min/max
    # covers it, one clustered file does
    low, high = contacts.agg(F.min("customerid"), F.max("customerid")).first()
    target = (low + high) // 2
    sorted_table, plain_table = table_name("clustered_lookup"), table_name("plain_lookup")
    replace_table(clustered(contacts, ["customerid"], 8), sorted_table)
    replace_table(contacts.repartition(8), plain_table)
    lookup = F.col("customerid") == target
    assert _scanned_rows(read_table(spark, sorted_table).where(lookup)) <= total // 4
    assert _scanned_rows(read_table(spark, plain_table).where(lookup)) == total


def test_masked_views_follow_rebuilt_tables(spark, sf001):
    from tessera.sources.store import read_table, replace_table
    view = P.customer_detail_masked_view_job(spark, sf001)
    before = view.count()
    from tessera.session import job_database
    table = f"{job_database(spark, sf001)}.customer_detail_publish"
    replace_table(read_table(spark, table).limit(5), table)
    assert before > 5 and spark.table(f"{job_database(spark, sf001)}.customer_detail_masked_view").count() == 5
