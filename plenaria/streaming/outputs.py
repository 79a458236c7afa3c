"""Files that a stream has written, batch by batch.

Each attempt at a batch writes to a folder of its own, and one row in a log then
names the folder that counts.  A batch that is replayed after a failure finds its
row and does nothing; what an interrupted attempt left is never read.  Everything
lies below one folder, so a new application goes on where the last one stopped,
whatever catalog it has.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "batch_id long, folder string"


class BatchFiles:
    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    @property
    def progress(self) -> str:
        """The folder for the stream's own checkpoint."""
        return f"{self._root}/progress"

    def _log(self) -> DataFrame:
        try:
            return self._spark.read.schema(LOG_SCHEMA).parquet(f"{self._root}/log")
        except AnalysisException:  # nothing is written yet
            return self._spark.createDataFrame([], LOG_SCHEMA)

    def write(self, batch_id: int, **outputs: DataFrame) -> None:
        """Write the named outputs of a batch, unless it is written already."""
        if not self._log().where(F.col("batch_id") == batch_id).isEmpty():
            return
        folder = f"batches/{batch_id}-{uuid.uuid4().hex}"
        for name, rows in outputs.items():
            rows.write.parquet(f"{self._root}/{folder}/{name}")
        row = self._spark.createDataFrame([(batch_id, folder)], LOG_SCHEMA).coalesce(1)
        row.write.mode("append").parquet(f"{self._root}/log")

    def read(self, name: str, schema) -> DataFrame:
        """All rows of an output, from every batch written."""
        folders = [r["folder"] for r in self._log().collect()]  # one row per batch
        if not folders:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(*[f"{self._root}/{f}/{name}" for f in folders])
