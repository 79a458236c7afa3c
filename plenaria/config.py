"""Session-level settings: shared work folders and the layer catalog.

Intermediate results that must outlive a task (checkpoints, written tables,
streaming progress) go under the shared folder named by ``spark.checkpoint.dir``.
A local session without that setting gets a fresh temporary folder; on a
cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Inferring "size(x) > 0" before each explode lets the predicate pushdown
    # copy the expression that builds x (a JSON parse, a quote-aware CSV
    # split) into a filter that runs in the scan tasks, before the input is
    # spread over the cores, and then again after: every body is parsed twice.
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.InferFiltersFromGenerate",
}

LAYERS = ("raw", "landing", "bronze", "silver", "gold", "quarantine")


_LIST_SETTINGS = ("spark.sql.optimizer.excludedRules",)


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        if key in _LIST_SETTINGS:
            current = [v for v in (spark.conf.get(key, "") or "").split(",") if v]
            value = ",".join(current + [v for v in value.split(",") if v not in current])
        spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and _is_local(spark):
        configured = tempfile.mkdtemp(prefix="plenaria-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` for state that outlives the application: the same for
    every session with one ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/plenaria/{name}"


def session_root(spark: SparkSession) -> str:
    """Folder holding this application's layer databases."""
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark).rstrip('/')}/warehouse/{app}"


def ensure_layer(spark: SparkSession, layer: str, root: str | None = None) -> str:
    """Create the database named after a layer if it is missing; return it."""
    if not spark.catalog.databaseExists(layer):
        location = f"{(root or session_root(spark)).rstrip('/')}/{layer}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")
    return layer


def spread(df, min_partitions: int | None = None):
    """Round-robin repartition ``df`` when it has fewer partitions than the
    session's default parallelism, so per-row heavy work (parsing large JSON
    or CSV texts) uses every core.  Inputs that are already split finely, as
    large inputs are, pass through without a shuffle, as do streams, whose
    micro-batches are split by the source."""
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def keep_where(df, condition):
    """Rows of ``df`` where ``condition`` holds, tested after ``df``'s columns
    are computed.

    A plain ``where`` on a column derived from a parsed body is pushed below
    the projection that parses it, with the parse copied into the condition
    once per reference, and below ``spread``'s repartition into the scan
    tasks.  Expressing the filter as a generator over a one-row array keeps it
    above the projection, so each body is parsed once, on every core."""
    from pyspark.sql import functions as F

    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))))
