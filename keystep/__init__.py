"""keystep: extract data from large SQL tables by walking a composite index one column at a time.

The walk enumerates an index's leading column by disjoint key ranges, filters
the key tuples by number or time, extends them one column at a time through
null-safe joins (or index-friendly lookups in a live database), and writes
JSON Lines key sets in separately committed batches. Every step is a Spark
DataFrame job; the same pipeline runs on Parquet files or a JDBC/DB-API source.
"""

__version__ = "0.1.0"
