"""Relational databases over JDBC: parallel query scans and bulk appends.

Connection details (URL, user, password, driver) are passed as options and
never stored by the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """Read the result of ``query`` as a table.

    With ``partition_column`` and bounds, the query becomes a derived table
    read in ``num_partitions`` parallel ranges of that column; the bounds only
    shape the ranges, rows outside them are still read.  Without them the
    query is read in one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in options.items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None:
        raise ValueError("a partitioned scan needs lower_bound and upper_bound")
    return (
        reader.option("dbtable", f"({query}) scan_query")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def jdbc_append(
    df: DataFrame, url: str, table: str, batch_size: int = 5000, num_partitions: int | None = None, **options: str
) -> None:
    """Bulk-insert ``df`` into an existing table, ``batch_size`` rows per
    statement batch, one connection per partition (capped by
    ``num_partitions``)."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
