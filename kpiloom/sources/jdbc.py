"""Reading query results from SQL databases over JDBC.

A SQL string is pushed to the database as a derived table, so filters and
joins written in it run on the database.  Given a numeric partition column
and its bounds, Spark opens ``num_partitions`` parallel connections, each
reading one range, instead of one connection fetching every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_source(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int = 10000) -> DataFrame:
    """All rows of ``sql`` run on the database at ``url``.

    ``properties`` carries the driver class and credentials; they are passed
    through to the JDBC driver and never logged.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({sql}) AS q").option("fetchsize", fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    return reader.load()
