"""Tables that grow by whole batches, and the log of what each batch held.

A run takes the keys that no committed batch holds (loads, documents), writes
their rows as the next batch and then commits it.  A batch is a partition of
each table, written as a whole.  If a run stops before its commit, the next run
gets the same batch number and replaces what was left.  Batches that are
committed are never written again, and readers see only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.config import apply_recommended_conf, ensure_layer

BATCH = "batch"


def create_batched(rows: DataFrame, name: str) -> None:
    """Create table ``name`` with the columns of ``rows`` and no batch yet, if
    it is missing.  Raises if it exists with other columns."""
    spark = rows.sparkSession
    apply_recommended_conf(spark)
    ensure_layer(spark, name.split(".")[0])
    if spark.catalog.tableExists(name):
        known = set(spark.table(name).columns) - {BATCH}
        if known != set(rows.columns):
            raise ValueError(f"columns of {name} differ: {sorted(known ^ set(rows.columns))}")
        return
    none = rows.limit(0).withColumn(BATCH, F.lit(0))
    none.write.format("parquet").partitionBy(BATCH).saveAsTable(name)


def write_batch(rows: DataFrame, name: str, batch: int) -> None:
    """Write ``rows`` as a batch of table ``name``, in place of whatever an
    interrupted run left there.  Columns are matched by name."""
    create_batched(rows, name)
    spark = rows.sparkSession
    columns = [f"`{c}`" for c in spark.table(name).columns if c != BATCH]
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({BATCH} = {batch}) SELECT {', '.join(columns)} FROM {{rows}}", rows=rows)


class BatchLog:
    """The keys of each batch, in table ``name``, and in ``<name>_commits`` one
    row per committed batch."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._commits = spark, name, f"{name}_commits"

    def last(self) -> int:
        """The number of the last committed batch; 0 if there is none."""
        if not self._spark.catalog.tableExists(self._commits):
            return 0
        return self._spark.table(self._commits).agg(F.max("committed")).first()[0] or 0

    def new_keys(self, rows: DataFrame, key: str) -> DataFrame:
        """The distinct values of ``key`` that no committed batch holds."""
        keys = rows.select(key).distinct()
        if not self._spark.catalog.tableExists(self._name):
            return keys
        done = self._spark.table(self._name).where(F.col(BATCH) <= self.last()).select(F.col(key).alias("_done"))
        return keys.join(done, F.col(key).eqNullSafe(F.col("_done")), "left_anti")

    def commit(self, keys: DataFrame, batch: int) -> None:
        """Record the keys, then the batch: a single row, so the commit
        happens or it does not."""
        write_batch(keys, self._name, batch)
        ensure_layer(self._spark, self._commits.split(".")[0])
        row = self._spark.createDataFrame([(batch,)], "committed int").coalesce(1)
        row.write.mode("append").format("parquet").saveAsTable(self._commits)


def committed(spark: SparkSession, name: str, last: int) -> str:
    """SQL for the rows of the batches up to ``last``, without their number."""
    columns = ", ".join(f"`{c}`" for c in spark.table(name).columns if c != BATCH)
    return f"(SELECT {columns} FROM {name} WHERE {BATCH} <= {last})"
