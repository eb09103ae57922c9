"""The database connector: copy a DataFrame into a JDBC table and read it back in parallel.

Writing appends from every task at once (``batchsize`` rows per round
trip).  Reading splits the table into ``num_partitions`` ranges of a
numeric, date or timestamp column, whose bounds come from one ``min``/
``max`` query; rows outside the bounds still land in the first or last
range, so nothing is lost.  The database must be reachable from every
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append the rows of ``df`` to ``table``; a rerun appends them again."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    out = df if num_partitions is None else df.repartition(num_partitions)
    out.write.jdbc(url, table, mode="append", properties=props)


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple:
    """(min, max) of a column, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row[0], row[1]


def read_table(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", column).option("lowerBound", str(lo)).option("upperBound", str(hi))
            .option("numPartitions", str(num_partitions)).options(**(properties or {})).load())
