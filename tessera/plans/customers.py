"""Customer change-feed loads: full load, daily upsert, range-windowed
denormalized upsert, watermark selections, version intervals, daily replay
and the feed's checks.

Change time is ``coalesce(update_dt, load_dt)`` throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import change_time
from tessera.operators import incremental as I
from tessera.operators.ordered import next_in_group
from tessera.operators.quality import check_not_null, check_relationships
from tessera.session import job_database
from tessera.sources.store import clustered, drop_table, new_folder, read_table, replace_table, table_exists
from tessera.sources.tables import read_source

CUSTOMER_KEY = "customer_sk"

# Feed column -> target column of the customer loads.
CUSTOMER_COLUMNS = [
    ("c_customer_sk", "customer_sk"),
    ("c_customer_id", "customer_id"),
    ("c_salutation", "customer_salutation"),
    ("c_first_name", "first_name"),
    ("c_last_name", "last_name"),
    ("c_birth_country", "birth_country"),
    ("c_email_address", "email_address"),
]

ADDRESS_COLUMNS = [
    ("ca_address_sk", "customer_address_sk"),
    ("ca_street_name", "street_name"),
    ("ca_city", "city"),
    ("ca_state", "state"),
    ("ca_country", "country"),
]


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "customer_data")


def _addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "customer_address_data")


def rename_customers(feed: DataFrame) -> DataFrame:
    """Feed rows under the target's names; values unchanged."""
    return feed.select(*[F.col(s).alias(t) for s, t in CUSTOMER_COLUMNS],
                       F.col("load_dt").alias("customer_load_dt"),
                       F.col("update_dt").alias("customer_update_dt"))


def denormalize(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customer rows left-joined to address rows on the current address key.

    Address versions multiply; a customer with no address (or a NULL key)
    keeps NULL address columns.  A sort-merge join on the address key at
    scale; AQE splits a hot key on the customer side.
    """
    c = customers.alias("c")
    a = addresses.alias("a")
    joined = c.join(a, F.col("c.c_current_addr_sk") == F.col("a.ca_address_sk"), "left")
    return joined.select(*[F.col(f"c.{s}").alias(t) for s, t in CUSTOMER_COLUMNS],
                         *[F.col(f"a.{s}").alias(t) for s, t in ADDRESS_COLUMNS],
                         F.col("c.load_dt").alias("customer_load_dt"),
                         F.col("c.update_dt").alias("customer_update_dt"),
                         F.col("a.load_dt").alias("address_load_dt"),
                         F.col("a.update_dt").alias("address_update_dt"))


def stage(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` once to ``table`` and read it back: later steps reuse the
    stored rows instead of recomputing (and rescanning the feed for) the
    plan, and the lineage is cut."""
    replace_table(df, table)
    return read_table(df.sparkSession, table)


def _apply_batch(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Refuse an ambiguous batch, else merge it into ``table`` as one
    snapshot; a failed run leaves the previous snapshot current.  The batch
    is staged first, so the feed is scanned once for the check and the
    merge together."""
    staged = stage(batch, f"{table}__batch")
    I.require_unique_batch(staged, CUSTOMER_KEY)
    replace_table(I.merge_upsert(read_table(spark, table), staged, CUSTOMER_KEY), table)
    drop_table(spark, f"{table}__batch")
    return read_table(spark, table)


def load_customers(spark: SparkSession, feed: DataFrame, table: str, day=None,
                   full_refresh: bool = False, date_col: str | None = None) -> DataFrame:
    """The daily customer load.

    First run (or a forced full refresh): the target is created from every
    feed row.  Later runs: the distinct rows changed on ``day`` are upserted
    on customer_sk.  Returns the stored target.  ``date_col`` names a stored
    change-date column of the feed, used to skip other days.
    """
    if full_refresh or not table_exists(spark, table):
        replace_table(rename_customers(feed), table)
        return read_table(spark, table)
    if day is None:
        raise ValueError("an incremental run needs the day to load")
    batch = rename_customers(I.change_window_day(feed, day, date_col=date_col)).distinct()
    return _apply_batch(spark, table, batch)


def latest_versions(feed: DataFrame, key: str, as_of) -> DataFrame:
    """Each key's version with the greatest change time at or before
    ``as_of`` (one partial then final aggregation, so a hot key collapses
    before the shuffle)."""
    cols = feed.columns
    return (feed.where(change_time() <= I.as_timestamp(as_of))
                .groupBy(key)
                .agg(F.max_by(F.struct(*cols), change_time()).alias("__v"))
                .select(*[F.col(f"__v.{c}").alias(c) for c in cols]))


def load_customers_denormalized(spark: SparkSession, customers: DataFrame,
                                addresses: DataFrame, table: str, min_date=None,
                                max_date=None, full_refresh: bool = False,
                                either_side: bool = False) -> DataFrame:
    """The denormalized customer load.

    First run: every customer row joined to its address rows.  Later runs:
    customers and addresses changed in [min_date, max_date] are each
    windowed, left-joined and upserted on customer_sk.  Because both sides
    are windowed, a changed customer whose address did not change gets NULL
    address columns and an address-only change is not picked up.

    With ``either_side``, the latest customer and address versions as of
    ``max_date`` are joined instead, and a row enters the batch when either
    side changed in the window: address-only changes reach their customers
    and unchanged addresses are kept.
    """
    if full_refresh or not table_exists(spark, table):
        replace_table(denormalize(customers, addresses), table)
        return read_table(spark, table)
    if min_date is None or max_date is None:
        raise ValueError("an incremental run needs min_date and max_date")
    if either_side:
        lo, hi = I.as_timestamp(min_date), I.as_timestamp(max_date)
        c = latest_versions(customers, "c_customer_sk", max_date)
        a = latest_versions(addresses, "ca_address_sk", max_date)
        changed = (F.coalesce("customer_update_dt", "customer_load_dt").between(lo, hi)
                   | F.coalesce("address_update_dt", "address_load_dt").between(lo, hi))
        batch = denormalize(c, a).where(changed).distinct()
    else:
        batch = denormalize(I.change_window_range(customers, min_date, max_date),
                            I.change_window_range(addresses, min_date, max_date)).distinct()
    return _apply_batch(spark, table, batch)


def customer_full_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First run of the daily load: rebuild the target from every row."""
    return load_customers(spark, _feed(spark, source_dir),
                          f"{job_database(spark, source_dir)}.customer_full_load", full_refresh=True)


def customer_denormalized_full_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_customers_denormalized(
        spark, _feed(spark, source_dir), _addresses(spark, source_dir),
        f"{job_database(spark, source_dir)}.customer_denormalized_full", full_refresh=True)


def target_change_time() -> F.Column:
    return change_time("customer_update_dt", "customer_load_dt")


def select_after_watermark(feed: DataFrame, target: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Feed rows newer than the target's high-water mark, renamed; with a
    lookback, rows at or after the mark minus ``lookback_days``."""
    mark = I.watermark(target, target_change_time())
    return rename_customers(I.rows_after_watermark(feed, change_time(), mark, lookback_days))


def customer_high_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.high_watermark(_feed(spark, source_dir), change_time())


def batch_key_check(feed: DataFrame, day) -> DataFrame:
    """Keys with several different rows in ``day``'s batch."""
    batch = rename_customers(I.change_window_day(feed, day))
    return I.batch_key_conflicts(batch, CUSTOMER_KEY)


BATCH_CHECK_DAY = "2024-02-15"


def customer_batch_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_key_check(_feed(spark, source_dir), BATCH_CHECK_DAY)


def customer_update_dt_not_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_not_null(_feed(spark, source_dir), "update_dt")


def address_orphan_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_relationships(_feed(spark, source_dir), "c_current_addr_sk",
                               _addresses(spark, source_dir), "ca_address_sk")


def _valid_until_next(versions: DataFrame, key: str) -> DataFrame:
    """``versions`` with ``valid_to``: the next later ``valid_from`` of the same
    ``key``, or NULL.  Two different versions with one ``valid_from`` make the
    job fail.  ``next_in_group`` stays balanced when one key holds a large
    share of all versions."""
    with_next = next_in_group(versions, key, "valid_from", "__next")
    conflict = F.raise_error(F.concat(F.lit(f"two versions of {key} "), F.col(key).cast("string"),
                                      F.lit(" share a change time")))
    valid_to = F.when(F.col("__next") == F.col("valid_from"), conflict.cast("timestamp_ntz")) \
                .otherwise(F.col("__next"))
    return with_next.withColumn("valid_to", valid_to).drop("__next")


def version_intervals(feed: DataFrame) -> DataFrame:
    """One validity interval per distinct version of each customer.

    valid_from is the change time; valid_to the customer's next later
    valid_from (NULL for the current version).
    """
    versions = (feed.distinct()
                    .select(*[F.col(s).alias(t) for s, t in CUSTOMER_COLUMNS],
                            F.col("c_current_addr_sk").alias("customer_address_sk"),
                            change_time().alias("valid_from")))
    return _valid_until_next(versions, CUSTOMER_KEY).withColumn("is_current", F.col("valid_to").isNull())


def customer_version_intervals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return version_intervals(_feed(spark, source_dir))


# Customer versions of one address that are joined in one task.
ADDRESS_SHARE = 100_000


def denormalized_history(customers: DataFrame, addresses: DataFrame, share: int = ADDRESS_SHARE) -> DataFrame:
    """Each customer version together with the address versions valid during
    it: one row per overlap, from the later start to the earlier end.

    The time before an address was first known, and all of it where the key is
    missing or has no address, has NULL address columns.  So the rows of a
    customer leave no gap, and none overlap.

    An address with more than ``share`` customer versions is joined in several
    parts, each with its own copy of the address's versions.
    """
    texts = [t for _, t in ADDRESS_COLUMNS[1:]]
    known = _valid_until_next(
        addresses.distinct().select(F.col("ca_address_sk").alias("address_sk"),
                                    *[F.col(s).alias(t) for s, t in ADDRESS_COLUMNS[1:]],
                                    change_time().alias("valid_from")), "address_sk")
    unknown = known.groupBy("address_sk").agg(F.min("valid_from").alias("valid_to")).select(
        "address_sk", *[F.lit(None).cast("string").alias(t) for t in texts],
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    versions = version_intervals(customers)
    parts = (versions.where("customer_address_sk IS NOT NULL")
                     .groupBy(F.col("customer_address_sk").alias("__hot")).count().where(F.col("count") > share)
                     .select("__hot", F.ceil(F.col("count") / share).cast("int").alias("__parts")))
    part = F.pmod(F.xxhash64(CUSTOMER_KEY, "valid_from"), F.coalesce("__parts", F.lit(1)))
    c = (versions.join(parts, F.col("customer_address_sk") == F.col("__hot"), "left")
                 .withColumn("part", part.cast("int")).alias("c"))
    a = (known.unionByName(unknown).join(parts, F.col("address_sk") == F.col("__hot"), "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1))).alias("a"))
    open_or = lambda bound, test: F.col(bound).isNull() | test
    overlap = (open_or("a.valid_from", open_or("c.valid_to", F.col("a.valid_from") < F.col("c.valid_to")))
               & open_or("a.valid_to", F.col("a.valid_to") > F.col("c.valid_from")))
    same = (F.col("c.customer_address_sk") == F.col("a.address_sk")) & (F.col("c.part") == F.col("a.part"))
    valid_to = F.least("c.valid_to", "a.valid_to")
    return c.join(a, same & overlap, "left").select(
        *[f"c.{t}" for _, t in CUSTOMER_COLUMNS], "c.customer_address_sk", *[f"a.{t}" for t in texts],
        F.greatest("c.valid_from", "a.valid_from").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"))


def customer_denormalized_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return denormalized_history(_feed(spark, source_dir), _addresses(spark, source_dir))


# --- daily replay -----------------------------------------------------------

def _latest_per_customer(rows: DataFrame, columns: list[str]) -> DataFrame:
    """What merging ``rows`` day by day leaves: each customer's last row, and
    every row without a key, which never matches another."""
    keyed = rows.where(F.col(CUSTOMER_KEY).isNotNull())
    last = keyed.groupBy(CUSTOMER_KEY).agg(F.max_by(F.struct(*columns), target_change_time()).alias("r"))
    return last.select("r.*").unionByName(rows.where(F.col(CUSTOMER_KEY).isNull()).select(columns))


def replay_daily_merges(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Rebuild ``table`` by applying the daily merge for every day of the
    feed, in date order, starting from an empty target.

    The batches of all days are written once, one folder a day.  A day is then
    committed by adding its folder to a log table, which costs the same
    however large the target is.  The target is each customer's last row in
    the log, and is written when the replay stops.  A day whose batch holds two
    different rows for one key stops it, with the target as of the day before.

    The log also tells which days are done: a replay that was stopped goes on
    with the next one, from the feed as it then is.  After the last day the log
    is dropped, and another call rebuilds the target from the start.
    """
    log = f"{table}__days"
    rows = rename_customers(feed).distinct().withColumn("day", F.to_date(target_change_time()))
    if table_exists(spark, log):
        done = read_table(spark, log).agg(F.max("day")).first()[0]
        rows = rows.where(F.col("day") > F.lit(done)) if done else rows
    else:
        columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        spark.sql(f"CREATE TABLE {log} ({columns}) USING parquet PARTITIONED BY (day) LOCATION '{new_folder(spark, log)}'")

    batches = new_folder(spark, log)
    clustered(rows.where("day IS NOT NULL"), ["day", CUSTOMER_KEY]).write.partitionBy("day").parquet(batches)
    written = spark.read.schema(rows.schema).parquet(batches)
    conflicts = (written.where(F.col(CUSTOMER_KEY).isNotNull()).groupBy("day", CUSTOMER_KEY).count()
                        .where("count > 1").groupBy("day").agg(F.lit(True).alias("conflict")))
    days = written.select("day").distinct().join(conflicts, "day", "left").orderBy("day").collect()
    for day, conflict in days:
        if conflict:
            break
        spark.sql(f"ALTER TABLE {log} ADD PARTITION (day = '{day}') LOCATION '{batches}/day={day}'")

    columns = [c for c in rows.columns if c != "day"]
    replace_table(_latest_per_customer(read_table(spark, log), columns), table)
    if not any(conflict for _, conflict in days):
        drop_table(spark, log)
    return read_table(spark, table)


def customer_daily_replay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_daily_merges(spark, _feed(spark, source_dir),
                               f"{job_database(spark, source_dir)}.customer_daily_replay")


# Reference SQL (DuckDB).
_RENAMED = """c_customer_sk AS customer_sk, c_customer_id AS customer_id,
  c_salutation AS customer_salutation, c_first_name AS first_name, c_last_name AS last_name,
  c_birth_country AS birth_country, c_email_address AS email_address,
  load_dt AS customer_load_dt, update_dt AS customer_update_dt"""

_CHANGE = "coalesce(update_dt, load_dt)"

CUSTOMER_FULL_LOAD_SQL = f"SELECT {_RENAMED} FROM customer_data"

CUSTOMER_DENORMALIZED_FULL_SQL = """
SELECT c.c_customer_sk AS customer_sk, c.c_customer_id AS customer_id,
  c.c_salutation AS customer_salutation, c.c_first_name AS first_name, c.c_last_name AS last_name,
  c.c_birth_country AS birth_country, c.c_email_address AS email_address,
  a.ca_address_sk AS customer_address_sk, a.ca_street_name AS street_name, a.ca_city AS city,
  a.ca_state AS state, a.ca_country AS country,
  c.load_dt AS customer_load_dt, c.update_dt AS customer_update_dt,
  a.load_dt AS address_load_dt, a.update_dt AS address_update_dt
FROM customer_data c LEFT JOIN customer_address_data a ON c.c_current_addr_sk = a.ca_address_sk
"""

CUSTOMER_HIGH_WATERMARK_SQL = f"""
SELECT min({_CHANGE}) AS min_change_dt,
       coalesce(max({_CHANGE}), TIMESTAMP '1900-01-01') AS max_change_dt
FROM customer_data
"""

CUSTOMER_BATCH_KEY_CHECK_SQL = f"""
SELECT customer_sk, COUNT(*) AS n_versions
FROM (SELECT DISTINCT {_RENAMED} FROM customer_data
      WHERE {_CHANGE} >= TIMESTAMP '{BATCH_CHECK_DAY}'
        AND {_CHANGE} < TIMESTAMP '{BATCH_CHECK_DAY}' + INTERVAL 1 DAY) b
WHERE customer_sk IS NOT NULL GROUP BY customer_sk HAVING COUNT(*) > 1
"""

CUSTOMER_UPDATE_DT_NOT_NULL_SQL = "SELECT * FROM customer_data WHERE update_dt IS NULL"

ADDRESS_ORPHAN_CHECK_SQL = """
SELECT * FROM customer_data c WHERE c.c_current_addr_sk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_address_data a WHERE a.ca_address_sk = c.c_current_addr_sk)
"""

CUSTOMER_VERSION_INTERVALS_SQL = f"""
WITH v AS (SELECT DISTINCT c_customer_sk AS customer_sk, c_customer_id AS customer_id,
             c_salutation AS customer_salutation, c_first_name AS first_name,
             c_last_name AS last_name, c_birth_country AS birth_country,
             c_email_address AS email_address, c_current_addr_sk AS customer_address_sk,
             {_CHANGE} AS valid_from
           FROM (SELECT DISTINCT * FROM customer_data) d)
SELECT v.*, (SELECT min(w.valid_from) FROM v w
             WHERE w.customer_sk = v.customer_sk AND w.valid_from > v.valid_from) AS valid_to,
       (SELECT min(w.valid_from) FROM v w
             WHERE w.customer_sk = v.customer_sk AND w.valid_from > v.valid_from) IS NULL AS is_current
FROM v
"""

CUSTOMER_DENORMALIZED_HISTORY_SQL = f"""
WITH c AS ({CUSTOMER_VERSION_INTERVALS_SQL}),
a AS (SELECT DISTINCT ca_address_sk AS k, ca_street_name AS street_name, ca_city AS city, ca_state AS state,
             ca_country AS country, {_CHANGE} AS f FROM customer_address_data),
known AS (SELECT *, (SELECT min(b.f) FROM a b WHERE b.k = a.k AND b.f > a.f) AS t FROM a),
cut AS (
  SELECT c.*, street_name, city, state, country, greatest(c.valid_from, f) AS vf, t
  FROM c JOIN known ON k = customer_address_sk AND f < coalesce(c.valid_to, TIMESTAMP '9999-01-01')
                   AND coalesce(t, TIMESTAMP '9999-01-01') > c.valid_from
  UNION ALL
  SELECT c.*, NULL, NULL, NULL, NULL, c.valid_from, first
  FROM c LEFT JOIN (SELECT k, min(f) AS first FROM a GROUP BY k) ON k = customer_address_sk
  WHERE first IS NULL OR first > c.valid_from)
SELECT customer_sk, customer_id, customer_salutation, first_name, last_name, birth_country, email_address,
       customer_address_sk, street_name, city, state, country, vf AS valid_from, least(valid_to, t) AS valid_to,
       least(valid_to, t) IS NULL AS is_current
FROM cut
"""

CUSTOMER_DAILY_REPLAY_SQL = f"""
WITH r AS (SELECT DISTINCT {_RENAMED}, {_CHANGE} AS ch FROM customer_data),
bad AS (SELECT min(day) AS d FROM (SELECT customer_sk, CAST(ch AS DATE) AS day FROM r
                                   WHERE customer_sk IS NOT NULL
                                   GROUP BY 1, 2 HAVING COUNT(*) > 1) x),
ok AS (SELECT * FROM r WHERE (SELECT d FROM bad) IS NULL OR CAST(ch AS DATE) < (SELECT d FROM bad))
SELECT customer_sk, customer_id, customer_salutation, first_name, last_name, birth_country,
       email_address, customer_load_dt, customer_update_dt
FROM ok QUALIFY row_number() OVER (PARTITION BY customer_sk ORDER BY ch DESC) = 1
"""

CUSTOMER_CHANGE_STREAM_SQL = f"""
SELECT {_RENAMED} FROM (SELECT DISTINCT * FROM customer_data) d
QUALIFY row_number() OVER (PARTITION BY c_customer_sk ORDER BY {_CHANGE} DESC) = 1
"""
