"""Turn snapshots of a scholarly catalogue into clean, versioned Parquet
tables with Spark, and answer the lookups those tables are built for."""

__version__ = "0.1.0"
