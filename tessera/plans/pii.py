"""Customer PII publishing: allow-listed copies, clustered and tagged
tables, the numbered PII table under its contract, masked views and keyed
deletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordered import global_row_number
from tessera.operators.quality import INTEGRAL, TEXT, contract_check, enforce_contract, not_true
from tessera.operators.tags import (
    PERSONAL_DATA,
    attach_tags,
    personal_data,
    publish_masked_view,
    resolve_column_tags,
    tags_for_columns,
)
from tessera.plans.customers import CUSTOMER_DENORMALIZED_FULL_SQL, denormalize
from tessera.session import job_database
from tessera.sources.store import clustered, read_table, replace_table
from tessera.sources.tables import read_source

CONTACT_COLUMNS = ["customerid", "customername", "contactnumber", "email", "address",
                   "customer_region"]
DETAIL_COLUMNS = ["customerid", "customername", "contactnumber", "email", "address", "region",
                  "creditcard", "cardprovider", "governmentid", "dateofbirth"]

# Where published tables are catalogued, for tag lookups.
DATABASE = "analytics_db"
SCHEMA = "published"
PII_TAG = "PII_POLICY_TAG_PROD"

# Tags of the published PII table where none are stored.
PII_TABLE_TAGS = {"EMAIL": PII_TAG, "CONTACTNUMBER": PII_TAG}

# Declared columns of the published PII table.
PII_CONTRACT = {
    "customerid": INTEGRAL, "customername": TEXT, "contactnumber": TEXT, "email": TEXT,
    "address": TEXT, "customer_region": TEXT, "rn": INTEGRAL,
}

# Readers of masked views: the role that sees raw values.
ALLOWED_ROLES = ["PII_READER"]
ANALYST_ROLE = "ANALYST"

# Customer ids removed from the detail table around the PII publish.
DELETE_BEFORE_PUBLISH = [1000000000001]
DELETE_AFTER_PUBLISH = [1000000000019]


def _contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "customer_contact").select(*CONTACT_COLUMNS)


def _tag_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "tag_references")


def number_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts numbered 1..N by customerid, ties broken by the other
    columns in order, all ascending with NULLs last."""
    return global_row_number(contacts, [F.col(c).asc_nulls_last() for c in CONTACT_COLUMNS])


def keyed_delete(spark: SparkSession, table: str, column: str, keys: list) -> DataFrame:
    """Delete the rows of a stored table whose ``column`` is one of ``keys``,
    rewriting it as one snapshot; rows whose test is NULL stay.  A table without
    such rows is left as it is."""
    current = read_table(spark, table)
    deleted = F.col(column).isin(keys)
    if not current.where(deleted).isEmpty():
        replace_table(current.where(not_true(deleted)), table)
    return read_table(spark, table)


def publish_tagged(spark: SparkSession, df: DataFrame, table: str, tag_refs: DataFrame,
                   object_name: str, config: dict[str, str] | None = None,
                   cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``table`` with its resolved PII tags attached to the
    columns, in the same write as the rows, so a rebuild never loses them.
    The column list comes from the query's schema; no rows are written to
    learn it."""
    resolved = resolve_column_tags(tag_refs, DATABASE, SCHEMA, object_name, config)
    tagged = attach_tags(df, tags_for_columns(resolved, df.columns))
    replace_table(clustered(tagged, cluster_by) if cluster_by else tagged, table)
    return read_table(spark, table)


def publish_customer_pii(spark: SparkSession, contacts: DataFrame, tag_refs: DataFrame,
                         table: str, detail_table: str | None = None) -> DataFrame:
    """The numbered customer contact table: contract-checked, tagged,
    clustered by customerid.  With ``detail_table``, the detail rows of
    DELETE_BEFORE_PUBLISH are deleted before the build and those of
    DELETE_AFTER_PUBLISH after it."""
    if detail_table is not None:
        keyed_delete(spark, detail_table, "customerid", DELETE_BEFORE_PUBLISH)
    # Numbering leaves the rows range-partitioned and sorted by customerid.
    result = enforce_contract(number_contacts(contacts), PII_CONTRACT)
    published = publish_tagged(spark, result, table, tag_refs, "customer_prod_pii",
                               PII_TABLE_TAGS)
    if detail_table is not None:
        keyed_delete(spark, detail_table, "customerid", DELETE_AFTER_PUBLISH)
    return published


def customer_row_number_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return number_contacts(_contacts(spark, source_dir))


def pii_contract_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return contract_check(number_contacts(_contacts(spark, source_dir)), PII_CONTRACT)


def customer_detail_publish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the allow-listed customer detail table."""
    table = f"{job_database(spark, source_dir)}.customer_detail_publish"
    replace_table(read_source(spark, source_dir, "customer_detail").select(*DETAIL_COLUMNS), table)
    return read_table(spark, table)


def customer_clustered_publish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact columns stored clustered by customerid."""
    table = f"{job_database(spark, source_dir)}.customer_clustered_publish"
    replace_table(clustered(_contacts(spark, source_dir), ["customerid"]), table)
    return read_table(spark, table)


def customer_tagged_publish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    table = f"{job_database(spark, source_dir)}.customer_tagged_publish"
    return publish_tagged(spark, _contacts(spark, source_dir), table,
                          _tag_refs(spark, source_dir), "customer_prod", {"EMAIL": PII_TAG})


def resolve_column_tags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve_column_tags(_tag_refs(spark, source_dir), DATABASE, SCHEMA,
                               "customer_detail_prod", {"EMAIL": PII_TAG})


def publish_masked(spark: SparkSession, table: str, view: str, tag_refs: DataFrame, object_name: str,
                   config: dict[str, str]) -> DataFrame:
    """Publish ``table`` as analysts see it, as ``view``."""
    resolved = resolve_column_tags(tag_refs, DATABASE, SCHEMA, object_name, config)
    tagged = list(tags_for_columns(resolved, spark.table(table).columns))
    return publish_masked_view(spark, table, view, tagged, ANALYST_ROLE, ALLOWED_ROLES)


def customer_masked_view_job(spark: SparkSession, source_dir: str, detail_table: str | None = None) -> DataFrame:
    """Publish the PII table, deleting from ``detail_table`` around it, then its
    masked view."""
    db, tag_refs = job_database(spark, source_dir), _tag_refs(spark, source_dir)
    publish_customer_pii(spark, _contacts(spark, source_dir), tag_refs, f"{db}.customer_pii_publish",
                         detail_table)
    return publish_masked(spark, f"{db}.customer_pii_publish", f"{db}.customer_masked_view", tag_refs,
                          "customer_prod_pii", PII_TABLE_TAGS)


def customer_detail_masked_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    customer_detail_publish_job(spark, source_dir)
    db = job_database(spark, source_dir)
    return publish_masked(spark, f"{db}.customer_detail_publish", f"{db}.customer_detail_masked_view",
                          _tag_refs(spark, source_dir), "customer_detail_prod", {"EMAIL": PII_TAG})


def audit_tags(published: dict[str, DataFrame], tag_refs: DataFrame) -> DataFrame:
    """Columns with personal data in the rows of the published tables, by table
    name, and the stored tag of each: table_name, column_name, kind, n_values,
    n_matches, tag_name.  A column without a tag is readable unmasked."""
    def audit(name: str, df: DataFrame) -> DataFrame:
        tags = resolve_column_tags(tag_refs, DATABASE, SCHEMA, name).select(
            F.col("column_name").alias("tagged"), "tag_name")
        found = personal_data(df).join(tags, F.upper("column_name") == F.col("tagged"), "left")
        return found.select(F.lit(name).alias("table_name"), "column_name", "kind", "n_values", "n_matches", "tag_name")

    return reduce(DataFrame.unionByName, [audit(name, df) for name, df in published.items()])


def pii_tag_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the rows that the customer tables are built from, so that a missing
    tag shows before they are published."""
    contacts = _contacts(spark, source_dir)
    return audit_tags({
        "CUSTOMER_PROD": contacts,
        "CUSTOMER_PROD_PII": contacts,  # its row number is no text
        "CUSTOMER_DETAIL_PROD": read_source(spark, source_dir, "customer_detail").select(*DETAIL_COLUMNS),
        "CUSTOMER_DENORMALIZED": denormalize(read_source(spark, source_dir, "customer_data"),
                                             read_source(spark, source_dir, "customer_address_data")),
    }, _tag_refs(spark, source_dir))


# Reference SQL (DuckDB).
CUSTOMER_DETAIL_PUBLISH_SQL = f"SELECT {', '.join(DETAIL_COLUMNS)} FROM customer_detail"

CUSTOMER_CLUSTERED_PUBLISH_SQL = f"SELECT {', '.join(CONTACT_COLUMNS)} FROM customer_contact"

CUSTOMER_ROW_NUMBER_SQL = f"""
SELECT {', '.join(CONTACT_COLUMNS)},
       ROW_NUMBER() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in CONTACT_COLUMNS)}) AS rn
FROM customer_contact
"""

RESOLVE_COLUMN_TAGS_SQL = """
WITH stored AS (
  SELECT column_name, max(tag_name) AS tag_name, 'stored' AS source FROM tag_references
  WHERE object_database = 'ANALYTICS_DB' AND object_schema = 'PUBLISHED'
    AND object_name = 'CUSTOMER_DETAIL_PROD'
  GROUP BY column_name)
SELECT * FROM stored
UNION ALL
SELECT 'EMAIL', 'PII_POLICY_TAG_PROD', 'config' WHERE NOT EXISTS (SELECT 1 FROM stored)
"""

# DuckDB's regexp_replace uses RE2, whose \\p classes match per code point.
_MASK = ("regexp_replace(regexp_replace(regexp_replace({c}, '\\p{{Lu}}', 'X', 'g'), "
         "'\\p{{Ll}}', 'x', 'g'), '\\p{{Nd}}', 'n', 'g')")

CUSTOMER_MASKED_VIEW_SQL = f"""
SELECT customerid, customername, {_MASK.format(c='contactnumber')} AS contactnumber,
       {_MASK.format(c='email')} AS email, address, customer_region, rn
FROM ({CUSTOMER_ROW_NUMBER_SQL}) n
"""

CUSTOMER_DETAIL_MASKED_VIEW_SQL = f"""
SELECT customerid, customername, contactnumber, email, address, region,
       {_MASK.format(c='creditcard')} AS creditcard, cardprovider,
       {_MASK.format(c='governmentid')} AS governmentid, CAST(NULL AS DATE) AS dateofbirth
FROM customer_detail
"""

_AUDITED_TEXTS = {
    "CUSTOMER_PROD": ("customer_contact", CONTACT_COLUMNS[1:]),
    "CUSTOMER_PROD_PII": ("customer_contact", CONTACT_COLUMNS[1:]),
    "CUSTOMER_DETAIL_PROD": ("customer_detail", DETAIL_COLUMNS[1:-1]),
    "CUSTOMER_DENORMALIZED": (f"({CUSTOMER_DENORMALIZED_FULL_SQL})", [
        "customer_id", "customer_salutation", "first_name", "last_name", "birth_country", "email_address",
        "street_name", "city", "state", "country"]),
}

PII_TAG_AUDIT_SQL = "WITH found AS (" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, count({column}) AS n_values,
  count(*) FILTER (regexp_full_match(trim({column}), '{form}')) AS n_matches FROM {rows} t"""
    for table, (rows, columns) in _AUDITED_TEXTS.items() for column in columns for kind, form in PERSONAL_DATA.items()
) + """)
SELECT f.*, (SELECT max(tag_name) FROM tag_references r
             WHERE r.object_database = 'ANALYTICS_DB' AND r.object_schema = 'PUBLISHED'
               AND r.object_name = f.table_name AND r.column_name = upper(f.column_name)) AS tag_name
FROM found f WHERE n_matches > 0
"""
