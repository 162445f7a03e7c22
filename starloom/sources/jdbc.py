"""Reading from a database over JDBC: a catalog query or a whole extract table.

Filters are sent to the database as part of the query, so only matching rows leave
it. A large table is read in parallel: ``partition_column`` (a numeric column such
as ``row_id``) is split into ``num_partitions`` ranges between its minimum and
maximum, each range read by its own connection; the bounds only shape the split,
every row is read whatever its value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The table list of a catalog: base tables of one schema (run inside the database).
PUBLIC_BASE_TABLES_QUERY = (
    "SELECT table_catalog, table_schema, table_name FROM information_schema.tables "
    "WHERE table_type = 'BASE TABLE' AND table_schema = 'public'"
)


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Rows of a SELECT run inside the database (one connection)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc(spark: SparkSession, url: str, query: str, options: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``query`` run inside the database reached at ``url`` (driver, user, ...
    in ``options``)."""
    return read_query(spark, url, query, options)


def read_table_parallel(spark: SparkSession, url: str, table: str, partition_column: str,
                        num_partitions: int, properties: dict[str, str] | None = None,
                        schema: T.StructType | None = None, fetch_size: int = 10_000) -> DataFrame:
    """All rows of ``table``, read over ``num_partitions`` connections split on
    ``partition_column``; with ``schema`` the columns are cast to the declared types."""
    bounds = read_query(
        spark, url, f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
        properties).first()
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if bounds is not None and bounds.lo is not None and num_partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds.lo)).option("upperBound", str(bounds.hi + 1))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    if schema is not None:
        by_lower = {c.lower(): c for c in df.columns}
        df = df.select(*[df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
