"""Customer change-feed loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import incremental as INC
from tessera.plans import customers as C
from tessera.sources import schemas
from tessera.sources.store import read_table, replace_table, table_exists
from tessera.sources.tables import read_source

from .conftest import assert_same_rows, bag, duck_over

FEED_SCHEMA = ("c_customer_sk bigint, c_customer_id string, c_current_cdemo_sk bigint, "
               "c_current_hdemo_sk bigint, c_current_addr_sk bigint, c_salutation string, "
               "c_first_name string, c_last_name string, c_birth_country string, "
               "c_email_address string, load_dt timestamp_ntz, update_dt timestamp_ntz")
ADDR_SCHEMA = ("ca_address_sk bigint, ca_street_name string, ca_city string, ca_state string, "
               "ca_country string, load_dt timestamp_ntz, update_dt timestamp_ntz")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def cust(sk, name, load, update=None, addr=None):
    # Customer rows made up for the tests; names and e-mails are not real.
    return (sk, f"ID{sk}", None, None, addr if addr is not None else sk, "Mr", name, "L", "X",
            f"{name}@example.com", ts(load), ts(update) if update else None)


def addr(sk, street, load, update=None):
    return (sk, street, "City", "ST", "US", ts(load), ts(update) if update else None)


@pytest.fixture
def denorm_case(spark):
    first = "2024-01-02 00:00:00"
    customers = spark.createDataFrame([
        cust(1, "a", first), cust(1, "a2", first, "2024-01-12 09:00:00"),
        cust(2, "b", first), cust(2, "b2", first, "2024-01-12 09:00:00"),
        cust(3, "c", first),
        cust(4, "d", first), cust(4, "d2", first, "2024-01-13 00:01:00"),
        cust(5, "e", "2024-01-13 00:00:00", addr=55),
    ], FEED_SCHEMA)
    addresses = spark.createDataFrame([
        addr(1, "s1", first), addr(1, "s1b", first, "2024-01-12 09:00:00"),
        addr(2, "s2", first), addr(3, "s3", first), addr(3, "s3b", first, "2024-01-12 09:00:00"),
        addr(4, "s4", first)], ADDR_SCHEMA)
    return customers, addresses


def test_denormalized_incremental_case(spark, denorm_case, table_name):
    customers, addresses = denorm_case
    table = table_name("denorm")
    before = "2024-01-11"
    C.load_customers_denormalized(spark, INC.changed_before(customers, before),
                                  INC.changed_before(addresses, before), table, full_refresh=True)
    got = C.load_customers_denormalized(spark, customers, addresses, table,
                                        min_date="2024-01-11", max_date="2024-01-13")
    rows = {r.customer_sk: (r.first_name, r.street_name) for r in got.collect()}
    assert rows == {1: ("a2", "s1b"), 2: ("b2", None), 3: ("c", "s3"), 4: ("d", "s4"),
                    5: ("e", None)}


def test_merge_same_batch_twice_equals_once(spark, sf001, table_name):
    feed = read_source(spark, sf001, "customer_data")
    table = table_name("daily")
    C.load_customers(spark, INC.changed_before(feed, "2024-02-15"), table, full_refresh=True)
    once = C.load_customers(spark, feed, table, day="2024-02-15").collect()
    twice = C.load_customers(spark, feed, table, day="2024-02-15").collect()
    assert bag(once) == bag(twice)


def test_conflicting_batch_is_refused_and_target_kept(spark, table_name):
    feed = spark.createDataFrame([
        cust(1, "a", "2024-01-01 00:00:00"),
        cust(1, "x", "2024-01-01 00:00:00", "2024-01-05 01:00:00"),
        cust(1, "y", "2024-01-01 00:00:00", "2024-01-05 02:00:00"),
    ], FEED_SCHEMA)
    table = table_name("conflict")
    C.load_customers(spark, INC.changed_before(feed, "2024-01-05"), table, full_refresh=True)
    with pytest.raises(INC.BatchKeyConflict):
        C.load_customers(spark, feed, table, day="2024-01-05")
    assert [r.first_name for r in read_table(spark, table).collect()] == ["a"]


def test_merge_updates_every_copy_and_inserts_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old"), (2, "keep"), (None, "t")], "k bigint, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "add"), (None, "b")], "k bigint, v string")
    got = sorted((r.k or 0, r.v) for r in INC.merge_upsert(target, batch, "k").collect())
    assert got == [(0, "b"), (0, "t"), (1, "new"), (1, "new"), (2, "keep"), (3, "add")]


def test_change_windows_edges(spark):
    feed = spark.createDataFrame([
        cust(1, "a", "2024-01-10 23:59:59"), cust(2, "b", "2024-01-11 00:00:00"),
        cust(3, "c", "2024-01-13 00:00:00"), cust(4, "d", "2024-01-13 00:00:01"),
        cust(5, "e", "2024-01-01 00:00:00", "2024-01-12 10:00:00")], FEED_SCHEMA)
    closed = {r.c_customer_sk for r in INC.change_window_range(feed, "2024-01-11", "2024-01-13").collect()}
    assert closed == {2, 3, 5}
    day = {r.c_customer_sk for r in INC.change_window_day(feed, "2024-01-12").collect()}
    assert day == {5}


@pytest.mark.parametrize("job,sql", [
    (C.customer_full_load_job, C.CUSTOMER_FULL_LOAD_SQL),
    (C.customer_denormalized_full_job, C.CUSTOMER_DENORMALIZED_FULL_SQL),
    (C.customer_high_watermark_job, C.CUSTOMER_HIGH_WATERMARK_SQL),
    (C.customer_batch_key_check_job, C.CUSTOMER_BATCH_KEY_CHECK_SQL),
    (C.customer_update_dt_not_null_job, C.CUSTOMER_UPDATE_DT_NOT_NULL_SQL),
    (C.address_orphan_check_job, C.ADDRESS_ORPHAN_CHECK_SQL),
    (C.customer_version_intervals_job, C.CUSTOMER_VERSION_INTERVALS_SQL),
    (C.customer_daily_replay_job, C.CUSTOMER_DAILY_REPLAY_SQL),
    (C.customer_denormalized_history_job, C.CUSTOMER_DENORMALIZED_HISTORY_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_jobs_match_reference(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), duck_over(source), sql)


def test_watermark_and_lookback(spark, sf001, table_name):
    feed = read_source(spark, sf001, "customer_data")
    table = table_name("wm")
    target = C.load_customers(spark, INC.changed_before(feed, "2024-02-15"), table, full_refresh=True)
    after = C.select_after_watermark(feed, target)
    lookback = C.select_after_watermark(feed, target, lookback_days=2)
    mark = target.agg(F.max(C.target_change_time())).first()[0]
    assert after.where(C.target_change_time() <= F.lit(mark)).count() == 0
    assert after.count() == feed.where(F.coalesce("update_dt", "load_dt") > F.lit(mark)).count()
    assert bag(after.collect()) - bag(lookback.collect()) == bag([])
    assert lookback.count() == feed.where(
        F.coalesce("update_dt", "load_dt") >= F.lit(mark - dt.timedelta(days=2))).count()


def test_watermark_of_empty_target_is_floor(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    feed = spark.createDataFrame([cust(1, "a", "1950-01-01 00:00:00")], FEED_SCHEMA)
    assert C.select_after_watermark(feed, C.rename_customers(empty)).count() == 1
    row = INC.high_watermark(empty, F.coalesce("update_dt", "load_dt")).first()
    assert row.min_change_dt is None and row.max_change_dt == ts("1900-01-01 00:00:00")


def test_replay_stops_at_a_conflict_and_resumes_there(spark, table_name):
    rows = [
        cust(1, "a", "2024-01-01 00:00:00"), cust(1, "a2", "2024-01-01 00:00:00", "2024-01-03 10:00:00"),
        cust(2, "b", "2024-01-02 00:00:00"), cust(2, "b", "2024-01-02 00:00:00"),
        cust(3, "c", "2024-01-02 05:00:00"), cust(1, "a3", "2024-01-01 00:00:00", "2024-01-06 01:00:00"),
        cust(3, "c2", "2024-01-02 05:00:00", "2024-01-07 01:00:00"),
        cust(2, "b2", "2024-01-02 00:00:00", "2024-01-08 00:00:00"),
    ]
    table = table_name("replay")
    # two different rows of customer 3 on the 7th: the replay stops before that day
    conflict = cust(3, "c3", "2024-01-02 05:00:00", "2024-01-07 02:00:00")
    stopped = C.replay_daily_merges(spark, spark.createDataFrame([*rows, conflict], FEED_SCHEMA), table)
    assert sorted((r.customer_sk, r.first_name) for r in stopped.collect()) == [(1, "a3"), (2, "b"), (3, "c")]
    assert spark.table(f"{table}__days").agg(F.max("day")).first()[0].isoformat() == "2024-01-06"
    # The corrected feed is taken up from the 7th on: a row that is new on an earlier day stays out.
    corrected = spark.createDataFrame([*rows, cust(9, "late", "2024-01-02 00:00:00")], FEED_SCHEMA)
    resumed = C.replay_daily_merges(spark, corrected, table)
    assert sorted((r.customer_sk, r.first_name) for r in resumed.collect()) == [(1, "a3"), (2, "b2"), (3, "c2")]
    assert not table_exists(spark, f"{table}__days")


def test_version_intervals_have_no_gaps(spark, sf001):
    iv = C.customer_version_intervals_job(spark, sf001)
    nxt = iv.alias("a").join(iv.alias("b"), (F.col("a.customer_sk") == F.col("b.customer_sk"))
                             & (F.col("a.valid_to") == F.col("b.valid_from")), "left_anti") \
        .where(F.col("a.valid_to").isNotNull())
    assert nxt.count() == 0
    assert iv.groupBy("customer_sk").agg(F.sum(F.col("is_current").cast("int")).alias("n")) \
             .where("n != 1").count() == 0


def test_version_conflict_fails(spark):
    feed = spark.createDataFrame([cust(1, "a", "2024-01-01 00:00:00"),
                                  cust(1, "b", "2024-01-01 00:00:00")], FEED_SCHEMA)
    with pytest.raises(Exception, match="share a change time"):
        C.version_intervals(feed).collect()


def test_next_in_group_matches_lead_with_a_hot_key(spark):
    from pyspark.sql import Window
    from tessera.operators.ordered import next_in_group
    rows = [(7, i) for i in range(300)] + [(k, i) for k in range(20) for i in range(3)] + \
        [(None, 5), (None, 9)]
    df = spark.createDataFrame(rows, "g bigint, t bigint")
    expect = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("g").orderBy("t")))
    got = next_in_group(df, "g", "t", "nxt", num_partitions=6)
    assert bag(got.collect()) == bag(expect.collect())


def test_denormalized_either_side_keeps_address_changes(spark, denorm_case, table_name):
    customers, addresses = denorm_case
    table = table_name("denorm_either")
    C.load_customers_denormalized(spark, INC.changed_before(customers, "2024-01-11"),
                                  INC.changed_before(addresses, "2024-01-11"), table, full_refresh=True)
    got = C.load_customers_denormalized(spark, customers, addresses, table, min_date="2024-01-11",
                                        max_date="2024-01-13", either_side=True)
    rows = {r.customer_sk: (r.first_name, r.street_name) for r in got.collect()}
    assert rows == {1: ("a2", "s1b"), 2: ("b2", "s2"), 3: ("c", "s3b"), 4: ("d", "s4"),
                    5: ("e", None)}


def _few_days(spark):
    # Made-up customer versions over four days.
    rows = [(k, f"v{day}", f"2024-01-0{day} 10:00:00") for day in range(1, 5) for k in (day, day + 1)]
    columns = [f.name for f in schemas.CUSTOMER_DATA]
    feed = spark.createDataFrame(rows, "k bigint, name string, at string")
    values = {"c_customer_sk": F.col("k"), "c_first_name": F.col("name"), "load_dt": F.to_timestamp_ntz("at")}
    return feed.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schemas.CUSTOMER_DATA.fields if f.name in columns])


def test_replay_that_died_keeps_its_days(spark, table_name, monkeypatch):
    feed, table = _few_days(spark), table_name("replay_died")

    def failing(df, name):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(C, "replace_table", failing)
        C.replay_daily_merges(spark, feed.where("load_dt < '2024-01-03'"), table)
    got = C.replay_daily_merges(spark, feed.where("load_dt >= '2024-01-02'"), table)
    assert {r.customer_sk: r.first_name for r in got.collect()} == {1: "v1", 2: "v2", 3: "v3", 4: "v4", 5: "v4"}


def test_second_replay_takes_late_rows(spark, table_name):
    feed, table = _few_days(spark), table_name("replay_late")
    C.replay_daily_merges(spark, feed, table)
    late = feed.where("c_customer_sk = 1").withColumn("c_customer_sk", F.lit(99).cast("bigint"))
    got = C.replay_daily_merges(spark, feed.unionByName(late), table)
    assert got.where("customer_sk = 99").count() == 1


def _scanned_rows(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics() \
        .apply("numOutputRows").value()


def test_stored_change_date_lets_windows_skip_data(spark, sf001, table_name):
    from tessera.sources.store import clustered, replace_table
    feed = read_source(spark, sf001, "customer_data")
    table = table_name("dated_feed")
    replace_table(clustered(INC.with_change_date(feed), ["change_date"], 8), table)
    stored = read_table(spark, table)
    plain_day = INC.change_window_day(feed, "2024-02-15")
    dated_day = INC.change_window_day(stored, "2024-02-15", date_col="change_date")
    assert bag(dated_day.drop("change_date").collect()) == bag(plain_day.collect())
    plain_range = INC.change_window_range(feed, "2024-02-10", "2024-02-12")
    dated_range = INC.change_window_range(stored, "2024-02-10", "2024-02-12", date_col="change_date")
    assert bag(dated_range.drop("change_date").collect()) == bag(plain_range.collect())
    total = feed.count()
    assert _scanned_rows(dated_day) <= total // 2
    assert _scanned_rows(INC.change_window_day(stored, "2024-02-15")) == total


def test_daily_load_with_dated_feed_matches_plain(spark, sf001, table_name):
    from tessera.sources.store import replace_table
    feed = read_source(spark, sf001, "customer_data")
    dated = table_name("dated")
    replace_table(INC.with_change_date(feed), dated)
    plain_t, dated_t = table_name("plain_t"), table_name("dated_t")
    for t in (plain_t, dated_t):
        C.load_customers(spark, INC.changed_before(feed, "2024-02-15"), t, full_refresh=True)
    plain = C.load_customers(spark, feed, plain_t, day="2024-02-15").collect()
    with_dates = C.load_customers(spark, read_table(spark, dated), dated_t, day="2024-02-15",
                                  date_col="change_date").collect()
    assert bag(plain) == bag(with_dates)


def test_history_splits_hot_addresses_and_leaves_no_gap(spark, sf001):
    customers = read_source(spark, sf001, "customer_data")
    hot = customers.agg(F.mode("c_current_addr_sk")).first()[0]
    # A third of the customers share one address.
    shared = F.when(F.col("c_customer_sk") % 3 == 0, F.lit(hot)).otherwise(F.col("c_current_addr_sk"))
    customers = customers.withColumn("c_current_addr_sk", shared)
    addresses = read_source(spark, sf001, "customer_address_data")
    whole = C.denormalized_history(customers, addresses).collect()
    assert bag(whole) == bag(C.denormalized_history(customers, addresses, share=10).collect())
    history = {}
    for r in whole:
        history.setdefault(r.customer_sk, []).append((r.valid_from, r.valid_to))
    versions = C.version_intervals(customers).groupBy("customer_sk").agg(F.min("valid_from"))
    assert {k: min(v)[0] for k, v in history.items()} == {r[0]: r[1] for r in versions.collect()}
    for spans in history.values():
        spans.sort()
        assert [a[1] for a in spans] == [b[0] for b in spans[1:]] + [None]


def test_two_versions_of_an_address_at_one_time_fail(spark, sf001):
    addresses = read_source(spark, sf001, "customer_address_data")
    clash = addresses.limit(1).withColumn("ca_city", F.lit("elsewhere"))
    with pytest.raises(Exception, match="share a change time"):
        C.denormalized_history(read_source(spark, sf001, "customer_data"), addresses.unionByName(clash)).collect()
