"""Account interest jobs over the transaction ledger and the rate bands.

Chain: daily totals -> running balance -> holding intervals -> rate band ->
time-weighted interest per customer -> external adjustments appended ->
schema contract -> published table (and even/odd copies).  Checks on the
ledger and the rate table live here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ledger as L
from tessera.operators.quality import (
    FLOAT64,
    INTEGRAL,
    check_accepted_values,
    check_relationships,
    check_unique,
    contract_check,
    enforce_contract,
)
from tessera.operators.ranges import band_join
from tessera.session import job_database
from tessera.sources.store import read_table, replace_table
from tessera.sources.tables import read_source

# Interest runs to an exclusive period end; the last interval of each
# customer ends there.
PERIOD_END = "2024-04-01"

# Declared columns of the published interest table.
INTEREST_CONTRACT = {"customer_id": INTEGRAL, "interest_earned": FLOAT64}

# Transaction types the ledger may carry.
LEDGER_TYPES = ["credit", "debit"]


def _ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "transaction_data")


def _rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "interest_rates")


def account_interest(ledger: DataFrame, rates: DataFrame, adjustments: DataFrame,
                     period_end: str = PERIOD_END) -> DataFrame:
    """Interest per customer plus one row per external adjustment.

    Adjustments are appended after grouping, repeats kept, so a customer id
    can appear more than once; the two parts are not summed together.
    """
    matched = L.balance_tier_match(L.balance_intervals(ledger, period_end), rates)
    extra = adjustments.select("customer_id", F.col("amount").cast("double").alias("interest_earned"))
    return L.tiered_interest(matched).unionByName(extra)


def publish_account_interest(spark: SparkSession, source_dir: str, table: str,
                             period_end: str = PERIOD_END) -> DataFrame:
    result = account_interest(_ledger(spark, source_dir), _rates(spark, source_dir),
                              read_source(spark, source_dir, "upstream_python_asset"), period_end)
    replace_table(enforce_contract(result, INTEREST_CONTRACT), table)
    return read_table(spark, table)


def account_interest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute, check against the contract, and publish the interest table."""
    return publish_account_interest(spark, source_dir,
                                    f"{job_database(spark, source_dir)}.account_interest")


def parity_split(df: DataFrame, key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """Rows with an even key and rows with an odd key; NULL keys go nowhere.

    Odd is "not divisible by 2", so negative keys work (-3 % 2 is -1)."""
    return df.where(F.col(key) % 2 == 0), df.where(F.col(key) % 2 != 0)


def interest_parity_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the interest table, then write its even and odd customer
    tables (each replaced) and return both with a parity column."""
    db = job_database(spark, source_dir)
    interest = account_interest_job(spark, source_dir)
    even, odd = parity_split(interest)
    replace_table(even, f"{db}.customer_even")
    replace_table(odd, f"{db}.customer_odd")
    return (read_table(spark, f"{db}.customer_even").withColumn("parity", F.lit("even"))
            .unionByName(read_table(spark, f"{db}.customer_odd").withColumn("parity", F.lit("odd"))))


def interest_contract_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    result = account_interest(_ledger(spark, source_dir), _rates(spark, source_dir),
                              read_source(spark, source_dir, "upstream_python_asset"))
    return contract_check(result, INTEREST_CONTRACT)


def running_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.running_balance(_ledger(spark, source_dir))


def balance_intervals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.balance_intervals(_ledger(spark, source_dir), PERIOD_END)


def balance_tier_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.balance_tier_match(L.balance_intervals(_ledger(spark, source_dir), PERIOD_END),
                                _rates(spark, source_dir))


def tiered_interest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.tiered_interest(balance_tier_match_job(spark, source_dir))


def interest_by_tier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.interest_by_tier(balance_tier_match_job(spark, source_dir))


def interest_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.interest_by_month(balance_tier_match_job(spark, source_dir))


def account_statement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.account_statement(_ledger(spark, source_dir), interest_by_month_job(spark, source_dir), PERIOD_END)


def repaired_ledger(ledger: DataFrame, period_end: str = PERIOD_END) -> tuple[DataFrame, DataFrame]:
    """The ledger with every posting once and debits subtracted, and the
    postings set aside, with their ``reason``.

    Types are read without regard to case and surrounding spaces.  Postings of
    another type or none, without a date, or dated on or after ``period_end``
    are set aside.  Rows that share a transaction_id are copies.
    """
    kind = F.lower(F.trim("transaction_type"))
    reason = (F.when(F.coalesce(~kind.isin(LEDGER_TYPES), F.lit(True)), "type")
               .when(F.col("transaction_date").isNull(), "no date")
               .when(F.col("transaction_date") >= F.lit(period_end).cast("date"), "after the period"))
    judged = ledger.withColumn("reason", reason)
    # Copies are alike, so they can be removed after the split, which shuffles each posting once.
    good = judged.where("reason is null").drop("reason").dropDuplicates(["transaction_id"])
    signed = F.when(kind == "debit", -F.col("amount")).otherwise(F.col("amount")).cast("decimal(18,2)")
    return (good.withColumn("amount", signed),
            judged.where("reason is not null").dropDuplicates(["transaction_id"]))


def interest_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each customer's reported interest was off, after the ledger is
    repaired.  The postings set aside go to the table ledger_quarantine."""
    ledger, rates = _ledger(spark, source_dir), _rates(spark, source_dir)
    repaired, set_aside = repaired_ledger(ledger)
    replace_table(set_aside, f"{job_database(spark, source_dir)}.ledger_quarantine")
    reported, corrected = (L.balance_tier_match(L.balance_intervals(rows, PERIOD_END), rates)
                           for rows in (ledger, repaired))
    return L.interest_difference(reported, corrected)


def ledger_untiered_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.untiered_intervals(L.balance_intervals(_ledger(spark, source_dir), PERIOD_END),
                                _rates(spark, source_dir))


def ledger_date_spine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.date_spine(_ledger(spark, source_dir))


def customer_day_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.customer_day_grid(_ledger(spark, source_dir))


def daily_balance_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.daily_balance_grid(_ledger(spark, source_dir))


# --- checks ----------------------------------------------------------------

def ledger_transaction_id_unique_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_unique(_ledger(spark, source_dir), "transaction_id")


def ledger_type_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_accepted_values(_ledger(spark, source_dir), "transaction_type", LEDGER_TYPES)


def out_of_period(ledger: DataFrame, period_end: str = PERIOD_END) -> DataFrame:
    """Rows dated on or after the period end (they give negative days)."""
    return ledger.where(F.col("transaction_date") >= F.lit(period_end).cast("date"))


def ledger_out_of_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return out_of_period(_ledger(spark, source_dir))


def adjustment_customer_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_relationships(read_source(spark, source_dir, "upstream_python_asset"),
                               "customer_id", _ledger(spark, source_dir), "customer_id")


def ledger_customer_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_relationships(_ledger(spark, source_dir), "customer_id",
                               read_source(spark, source_dir, "customer_data"), "c_customer_sk")


def rate_band_problems(rates: DataFrame) -> DataFrame:
    """Problems of a band table: rate_id, other_rate_id, problem.

    'incomplete' for a band with a NULL bound or rate, 'inverted' for
    min > max, and 'overlap' once per unordered pair of bands whose closed
    ranges share a value (rate_id the smaller id).  Two closed ranges
    overlap exactly when one's start lies in the other, so the pairs come
    from the band join of band starts against the bands.
    """
    null_part = (F.col("min_balance").isNull() | F.col("max_balance").isNull()
                 | F.col("interest_rate").isNull())
    incomplete = rates.where(null_part).select(
        "rate_id", F.lit(None).cast("int").alias("other_rate_id"), F.lit("incomplete").alias("problem"))
    bounded = rates.where(F.col("min_balance").isNotNull() & F.col("max_balance").isNotNull())
    inverted = bounded.where(F.col("min_balance") > F.col("max_balance")).select(
        "rate_id", F.lit(None).cast("int").alias("other_rate_id"), F.lit("inverted").alias("problem"))
    valid = bounded.where(F.col("min_balance") <= F.col("max_balance")) \
        .select("rate_id", "min_balance", "max_balance")
    starts = valid.select(F.col("rate_id").alias("start_id"), F.col("min_balance").alias("start"))
    hits = band_join(starts, F.col("start"), valid, "min_balance", "max_balance")
    overlaps = (hits.where(F.col("start_id") != F.col("rate_id"))
                    .select(F.least("start_id", "rate_id").alias("rate_id"),
                            F.greatest("start_id", "rate_id").alias("other_rate_id"))
                    .distinct()
                    .withColumn("problem", F.lit("overlap")))
    return incomplete.unionByName(inverted).unionByName(overlaps)


def rate_band_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rate_band_problems(_rates(spark, source_dir))


# Reference SQL (DuckDB).  The running balance is stated as in a warehouse:
# a RANGE window over the raw rows, whose same-day rows share one total,
# then DISTINCT.
RUNNING_BALANCE_SQL = """
SELECT DISTINCT customer_id, transaction_date,
       CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY customer_id ORDER BY transaction_date)
            AS DECIMAL(38,2)) AS running_total
FROM transaction_data WHERE transaction_date IS NOT NULL
"""

BALANCE_INTERVALS_SQL = f"""
SELECT customer_id, transaction_date, running_total,
       LEAD(transaction_date, 1, DATE '{PERIOD_END}') OVER w AS next_transaction_date,
       CAST(LEAD(transaction_date, 1, DATE '{PERIOD_END}') OVER w - transaction_date AS INTEGER)
           AS difference_days
FROM ({RUNNING_BALANCE_SQL}) r
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date)
"""

BALANCE_TIER_MATCH_SQL = f"""
SELECT b.*, r.rate_id, r.interest_rate
FROM ({BALANCE_INTERVALS_SQL}) b
JOIN interest_rates r ON b.running_total BETWEEN r.min_balance AND r.max_balance
"""

TIERED_INTEREST_SQL = f"""
SELECT customer_id,
       CAST(SUM(running_total * difference_days * interest_rate) AS DOUBLE) AS interest_earned
FROM ({BALANCE_TIER_MATCH_SQL}) m GROUP BY customer_id
"""

_EXACT_INTEREST = f"""
SELECT customer_id, SUM(running_total * difference_days * interest_rate) AS interest
FROM ({BALANCE_TIER_MATCH_SQL}) m GROUP BY customer_id
"""

INTEREST_RESTATEMENT_SQL = f"""
WITH repaired AS (
  SELECT DISTINCT ON (transaction_id) customer_id, transaction_date,
         CASE lower(trim(transaction_type)) WHEN 'debit' THEN -amount ELSE amount END AS amount
  FROM transaction_data
  WHERE lower(trim(transaction_type)) IN ('credit', 'debit') AND transaction_date < DATE '{PERIOD_END}'),
reported AS ({_EXACT_INTEREST}),
corrected AS ({_EXACT_INTEREST.replace("transaction_data", "repaired")})
SELECT customer_id, CAST(coalesce(r.interest, 0) AS DOUBLE) AS interest_reported,
       CAST(coalesce(c.interest, 0) AS DOUBLE) AS interest_corrected,
       CAST(coalesce(c.interest, 0) - coalesce(r.interest, 0) AS DOUBLE) AS difference
FROM reported r FULL JOIN corrected c USING (customer_id)
"""

INTEREST_BY_TIER_SQL = f"""
SELECT customer_id, rate_id, CAST(SUM(difference_days) AS BIGINT) AS interval_days,
       CAST(SUM(running_total * difference_days * interest_rate) AS DOUBLE) AS interest_earned
FROM ({BALANCE_TIER_MATCH_SQL}) m GROUP BY customer_id, rate_id
"""

# Every day of every interval, counted in its month.
INTEREST_BY_MONTH_SQL = f"""
WITH days AS (
  SELECT customer_id, running_total, interest_rate,
         CASE WHEN next_transaction_date < transaction_date THEN -1 ELSE 1 END AS n,
         unnest(generate_series(least(transaction_date, next_transaction_date),
                                greatest(transaction_date, next_transaction_date) - INTERVAL 1 DAY,
                                INTERVAL 1 DAY)) AS day
  FROM ({BALANCE_TIER_MATCH_SQL}) m)
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(SUM(n) AS BIGINT) AS interval_days,
       CAST(SUM(running_total * n * interest_rate) AS DOUBLE) AS interest_earned
FROM days GROUP BY 1, 2
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH customers AS (SELECT customer_id, date_trunc('month', min(transaction_date)) AS first
                   FROM transaction_data GROUP BY customer_id),
months AS (SELECT customer_id, CAST(unnest(generate_series(first, DATE '{PERIOD_END}' - INTERVAL 1 DAY,
                                                           INTERVAL 1 MONTH)) AS DATE) AS month
           FROM customers WHERE first IS NOT NULL),
sums AS (SELECT m.customer_id, m.month,
                coalesce(sum(t.amount) FILTER (t.transaction_date < m.month), 0) AS before,
                coalesce(sum(t.amount) FILTER (t.transaction_date >= m.month), 0) AS posted,
                count(*) FILTER (t.transaction_date >= m.month) AS n
         FROM months m LEFT JOIN transaction_data t ON t.customer_id IS NOT DISTINCT FROM m.customer_id
                                                   AND t.transaction_date < m.month + INTERVAL 1 MONTH
         GROUP BY 1, 2)
SELECT s.customer_id, s.month, before AS opening_balance, posted AS posted_amount, n AS n_postings,
       before + posted AS closing_balance, coalesce(i.interest_earned, 0) AS interest_earned
FROM sums s LEFT JOIN ({INTEREST_BY_MONTH_SQL}) i
  ON i.customer_id IS NOT DISTINCT FROM s.customer_id AND i.month = s.month
"""

ACCOUNT_INTEREST_SQL = f"""
{TIERED_INTEREST_SQL}
UNION ALL
SELECT customer_id, CAST(amount AS DOUBLE) AS interest_earned FROM upstream_python_asset
"""

INTEREST_PARITY_SPLIT_SQL = f"""
SELECT customer_id, interest_earned,
       CASE WHEN customer_id % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM ({ACCOUNT_INTEREST_SQL}) a WHERE customer_id IS NOT NULL
"""

LEDGER_UNTIERED_BALANCES_SQL = f"""
SELECT * FROM ({BALANCE_INTERVALS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM interest_rates r
                  WHERE b.running_total BETWEEN r.min_balance AND r.max_balance)
"""

LEDGER_DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS transaction_date
FROM (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM transaction_data) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL
"""

CUSTOMER_DAY_GRID_SQL = f"""
SELECT c.customer_id, s.transaction_date
FROM (SELECT DISTINCT customer_id FROM transaction_data) c, ({LEDGER_DATE_SPINE_SQL}) s
"""

DAILY_BALANCE_GRID_SQL = f"""
SELECT g.customer_id, g.transaction_date AS balance_date,
       (SELECT r.running_total FROM ({RUNNING_BALANCE_SQL}) r
        WHERE r.customer_id IS NOT DISTINCT FROM g.customer_id
          AND r.transaction_date <= g.transaction_date
        ORDER BY r.transaction_date DESC LIMIT 1) AS balance
FROM ({CUSTOMER_DAY_GRID_SQL}) g
WHERE g.transaction_date >= (SELECT min(t.transaction_date) FROM transaction_data t
                             WHERE t.customer_id IS NOT DISTINCT FROM g.customer_id)
"""

LEDGER_TRANSACTION_ID_UNIQUE_SQL = """
SELECT transaction_id AS value, COUNT(*) AS n_records FROM transaction_data
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
"""

LEDGER_TYPE_VALUES_SQL = """
SELECT transaction_type AS value, COUNT(*) AS n_records FROM transaction_data
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('credit', 'debit')
GROUP BY transaction_type
"""

LEDGER_OUT_OF_PERIOD_SQL = f"""
SELECT * FROM transaction_data WHERE transaction_date >= DATE '{PERIOD_END}'
"""

ADJUSTMENT_CUSTOMER_CHECK_SQL = """
SELECT * FROM upstream_python_asset a
WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM transaction_data t WHERE t.customer_id = a.customer_id)
"""

LEDGER_CUSTOMER_CHECK_SQL = """
SELECT * FROM transaction_data t
WHERE t.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_data c WHERE c.c_customer_sk = t.customer_id)
"""

RATE_BAND_CHECK_SQL = """
SELECT rate_id, CAST(NULL AS INTEGER) AS other_rate_id, 'incomplete' AS problem FROM interest_rates
WHERE min_balance IS NULL OR max_balance IS NULL OR interest_rate IS NULL
UNION ALL
SELECT rate_id, CAST(NULL AS INTEGER), 'inverted' FROM interest_rates WHERE min_balance > max_balance
UNION ALL
SELECT a.rate_id, b.rate_id, 'overlap' FROM interest_rates a JOIN interest_rates b
  ON a.rate_id < b.rate_id AND a.min_balance <= a.max_balance AND b.min_balance <= b.max_balance
 AND a.min_balance <= b.max_balance AND b.min_balance <= a.max_balance
"""
