"""Table scans: Parquet tables in a folder, and catalog registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plenaria.config import ensure_layer


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The table's path as a file-stream source: a one-name glob, which the
    stream source accepts whether the table is one Parquet file or a folder
    of them (a bare file path is refused as a stream's base path)."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def forget_table(spark: SparkSession, name: str) -> None:
    """Remove the declaration of external table ``name``, if there is one.  Its
    files stay.  Raises for a managed table, whose files would go with it."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table: dropping it would delete its files")
        spark.sql(f"DROP TABLE {name}")


def register_source(
    spark: SparkSession, name: str, path: str, layer: str = "raw"
) -> str:
    """Declare an existing Parquet path as the external table ``layer.name``.

    The table is declared anew each time, so it always names this very path
    and lists the files that are there now.  Only catalog metadata changes;
    the data stays where it is.  Returns the qualified name.
    """
    ensure_layer(spark, layer)
    qualified = f"{layer}.{name}"
    forget_table(spark, qualified)
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return qualified


def register_sources(
    spark: SparkSession, base_dir: str, names: list[str], layer: str = "raw"
) -> dict[str, str]:
    """Register several ``<base_dir>/<name>.parquet`` tables under ``layer``."""
    return {n: register_source(spark, n, table_path(base_dir, n), layer) for n in names}
