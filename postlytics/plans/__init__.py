"""One function per report or job. Each takes ``(spark, base, ...)``,
where ``base`` is the folder holding the landed Parquet tables, and
returns a DataFrame; keyword parameters default to the service's settings."""
