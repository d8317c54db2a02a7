"""tessera: batch warehouse jobs expressed as Spark DataFrame plans.

The package builds an order fact table, computes running balances and tiered
interest from an account ledger, loads customer change feeds incrementally
(day windows, upserts, appends, deletes, streams), publishes customer tables
with PII column tags and masked views, and runs data-quality checks (keys,
references, accepted values, schema contracts and freshness).

Layout:
    sources/    reading raw Parquet tables and CSV seeds; the table store
    functions/  column expressions (hashed keys, change time, masking)
    operators/  reusable DataFrame -> DataFrame operators
    plans/      end-to-end jobs that take (spark, source_dir, ...)
    streaming/  Structured Streaming jobs with upserted targets
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
