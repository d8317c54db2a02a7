"""PII column tags: resolving them, attaching them to a table's columns, and
masked views for readers outside an allowed role.

A tag travels as column metadata (``{"tag": name, "tag_value": "PII"}``):
Spark keeps it through aliases and writes it into the Parquet footer, so a
stored table still carries its tags after every rebuild.  A masked view is
not access control; whoever can read the files can read the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import mask_text_sql

TAG_VALUE = "PII"

RESOLVED_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("tag_name", T.StringType()),
    T.StructField("source", T.StringType()),
])


def resolve_column_tags(tag_refs: DataFrame, database: str, schema: str, table: str,
                        config: dict[str, str] | None = None) -> DataFrame:
    """Tags of a target table's columns: column_name, tag_name, source.

    The target's three names are upper-cased and compared exactly with the
    stored references.  If any reference matches, there is one row per
    stored column name with the greatest of its tag names (by code point)
    and source 'stored', and the configured tags are ignored.  Otherwise the
    configured tags are returned with source 'config'.
    """
    spark = tag_refs.sparkSession
    target = (F.col("object_database") == database.upper()) & \
        (F.col("object_schema") == schema.upper()) & (F.col("object_name") == table.upper())
    stored = (tag_refs.where(target)
                      .groupBy("column_name")
                      .agg(F.max("tag_name").alias("tag_name"))
                      .withColumn("source", F.lit("stored")))
    configured = spark.createDataFrame(
        [(c, t, "config") for c, t in (config or {}).items()], RESOLVED_SCHEMA)
    # Configured tags apply only when nothing is stored for the target.
    fallback = configured.where(~tag_refs.where(target).exists())
    return stored.unionByName(fallback)


def tags_for_columns(resolved: DataFrame, columns: list[str]) -> dict[str, str]:
    """Map each column of ``columns`` to its resolved tag.

    A tag applies to the column whose upper-cased name equals the tag's
    column_name exactly; names matching no column are ignored.  The resolved
    tags of one table are a handful of rows, read on the driver.
    """
    by_upper = {c.upper(): c for c in columns}
    tags = {}
    for row in resolved.select("column_name", "tag_name").collect():
        column = by_upper.get(row["column_name"])
        if column is not None:
            tags[column] = row["tag_name"]
    return tags


# What whole values of personal data look like, surrounding spaces aside.
PERSONAL_DATA = {
    "email": r"[^\s\p{Z}@]+@[^\s\p{Z}@]+\.[^\s\p{Z}@]+",
    "card": r"[ -]*([0-9][ -]*){16}",
    "government_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"[ +().-]*([0-9][ +().-]*){10,11}( ext [0-9]+)?",
}


def personal_data(df: DataFrame) -> DataFrame:
    """Text columns of ``df`` that hold personal data, one row per column and
    kind found: column_name (lower case), kind, n_values (those not NULL),
    n_matches.

    Every value is tested, in one pass whose only shuffle is a row of counts
    per task."""
    texts = [name for name, kind in df.dtypes if kind == "string"]
    if not texts:
        return df.sparkSession.createDataFrame(
            [], "column_name string, kind string, n_values bigint, n_matches bigint")
    counts = [F.struct(F.lit(name.lower()).alias("column_name"), F.lit(kind).alias("kind"),
                       F.count(f"`{name}`").alias("n_values"),
                       F.count_if(F.trim(f"`{name}`").rlike(rf"\A(?:{form})\z")).alias("n_matches"))
              for name in texts for kind, form in PERSONAL_DATA.items()]
    return df.agg(F.array(*counts).alias("found")).select(F.inline("found")).where("n_matches > 0")


def attach_tags(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Attach ``tags`` to the columns' metadata, just before a write
    (computed expressions drop metadata, aliases and writes keep it)."""
    for column, tag in tags.items():
        df = df.withMetadata(column, {"tag": tag, "tag_value": TAG_VALUE})
    return df


def column_tags(df: DataFrame) -> dict[str, str]:
    """The tags carried by ``df``'s columns."""
    return {f.name: f.metadata["tag"] for f in df.schema.fields if "tag" in f.metadata}


def masked(df: DataFrame, tagged: list[str], reader_role: str,
           allowed_roles: list[str]) -> DataFrame:
    """``df`` as ``reader_role`` sees it: tagged text columns masked
    character by character and other tagged columns NULL, unless the role
    is allowed.  The role test is a constant, folded away by the optimizer."""
    return df.selectExpr(*_masked_columns(df, tagged, reader_role, allowed_roles))


def _masked_columns(df: DataFrame, tagged: list[str], reader_role: str, allowed_roles: list[str]) -> list[str]:
    if reader_role.upper() in {r.upper() for r in allowed_roles}:
        tagged = []
    out = []
    for name, kind in df.dtypes:
        if name not in tagged:
            out.append(f"`{name}`")
        elif kind == "string":
            out.append(f"{mask_text_sql(f'`{name}`')} AS `{name}`")
        else:
            out.append(f"CAST(NULL AS {kind}) AS `{name}`")
    return out


def publish_masked_view(spark: SparkSession, table: str, name: str, tagged: list[str], reader_role: str,
                        allowed_roles: list[str]) -> DataFrame:
    """Publish the masked rows of a catalog table as a catalog view.

    The catalog keeps the view's text: later sessions can read it, and it
    shows the new rows after the table is rebuilt."""
    columns = ", ".join(_masked_columns(spark.table(table), tagged, reader_role, allowed_roles))
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {table}")
    return spark.table(name)
