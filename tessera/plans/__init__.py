"""End-to-end jobs.  Each ``*_job(spark, source_dir)`` reads the source
tables, runs one job and returns its result; lower-level functions take
DataFrames and explicit table paths."""
