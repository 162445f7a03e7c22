"""starloom: turn wide, messy extracts into star schemas with Spark.

The package is organised by the kind of work:

* ``functions``  Column -> Column scalars (missing tokens, sentinels, dates, integers).
* ``operators``  DataFrame -> DataFrame building blocks (renames, deduplication,
  dense surrogate keys, null-safe lookups, audits, catalog listings, clustering).
* ``plans``      the declarative star model and the freight-permit preset.
* ``sources``    readers: Parquet tables, folders of XLSX workbooks, JDBC.
* ``sinks``      writers: folder warehouses, delimited export, the star loader.
* ``streaming``  Structured Streaming versions of the ingest and the dimension upkeep.
* ``jobs``       ready-made jobs over a folder of input tables.
"""

__version__ = "0.1.0"
