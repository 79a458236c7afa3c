"""Data quality: contracts, coercion, validation, quarantine and data tests.

A contract is a list of columns with a Spark type and a nullability flag.
Validation never trusts ``StructField.nullable`` (file sources relax it); it
computes, per row, an array of violated checks in one projection, so the
accepted and rejected sides come from the same evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenaria.functions.scalars import whole_number

VIOLATION_TYPE = T.StructType(
    [T.StructField("column_name", T.StringType()), T.StructField("check_name", T.StringType())]
)


@dataclass(frozen=True)
class ContractColumn:
    name: str
    dtype: str
    nullable: bool = True


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[ContractColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.dtype), c.nullable) for c in self.columns]
        )


def coerce_value(col: Column, dtype: str) -> Column:
    """Convert to ``dtype``; integer targets accept whole-number text (``'12.0'``)."""
    if dtype in ("bigint", "int", "long", "integer"):
        out = whole_number(col)
        return out if dtype in ("bigint", "long") else out.try_cast("int")
    return col.try_cast(dtype)


def annotate(
    df: DataFrame, contract: Contract, coerce: tuple[str, ...] = (), violations_col: str = "_violations"
) -> DataFrame:
    """Coerce the ``coerce`` columns and attach an array of violations.

    A coerced value that is non-null before and null after is a ``type``
    violation; a required column that is null otherwise is ``not_null``.
    Missing contract columns raise, extra columns pass.
    """
    missing = [c for c in contract.names if c not in df.columns]
    if missing:
        raise ValueError(f"{contract.name}: missing columns {missing}")
    dtypes = {c.name: c.dtype for c in contract.columns}
    checks = []
    replaced = {}
    for name in contract.names:
        src = F.col(name)
        if name in coerce:
            value = coerce_value(src, dtypes[name])
            type_bad = src.isNotNull() & value.isNull()
            checks.append(F.when(type_bad, F.struct(F.lit(name), F.lit("type"))))
            replaced[name] = value
        else:
            type_bad = F.lit(False)
            value = src
        if name in contract.required:
            checks.append(
                F.when(value.isNull() & ~type_bad, F.struct(F.lit(name), F.lit("not_null")))
            )
    if not checks:
        return df.withColumns(replaced).withColumn(violations_col, F.array().cast(T.ArrayType(VIOLATION_TYPE)))
    arr = F.filter(F.array(*checks), lambda v: v.isNotNull()).cast(T.ArrayType(VIOLATION_TYPE))
    return df.withColumns({**replaced, violations_col: arr})


def validate_presence(df: DataFrame, contract: Contract) -> None:
    """Raise when a contract column is absent; extra columns pass."""
    missing = [c for c in contract.names if c not in df.columns]
    if missing:
        raise ValueError(f"{contract.name}: missing columns {missing}")


def quarantine(
    annotated: DataFrame, scope: str = "row", group_col: str | None = None,
    violations_col: str = "_violations",
) -> tuple[DataFrame, DataFrame]:
    """Split annotated rows into (accepted, rejected).

    ``scope`` is ``row`` (each failing row), ``file`` (every row of a group,
    named by ``group_col``, that holds a failing row) or ``batch`` (everything
    when any row fails).  The caller should persist or checkpoint
    ``annotated`` first so both sides come from one evaluation.
    """
    bad = F.size(F.col(violations_col)) > 0
    if scope == "row":
        return annotated.where(~bad), annotated.where(bad)
    if scope == "file":
        failing = annotated.where(bad).select(group_col).distinct()
        accepted = annotated.join(failing, group_col, "left_anti")
        rejected = annotated.join(failing, group_col, "left_semi")
        return accepted, rejected
    if scope == "batch":
        any_bad = annotated.select(F.max(bad.cast("int"))).scalar()
        batch_bad = F.coalesce(any_bad, F.lit(0)) == 1
        return annotated.where(~batch_bad), annotated.where(batch_bad)
    raise ValueError(f"unknown scope {scope!r}")


def violation_rows(annotated: DataFrame, key_cols: list[str], violations_col: str = "_violations") -> DataFrame:
    """One row per violation: the keys, column_name and check_name."""
    return annotated.select(*key_cols, F.inline(violations_col))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null; the test passes when this is empty."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_not_null_count(df: DataFrame, col: str) -> int:
    return df.agg(F.count_if(F.col(col).isNull())).first()[0]


def check_unique_count(df: DataFrame, col: str) -> int:
    return check_unique(df, col).count()


def column_tests(df: DataFrame, model: str, col: str) -> DataFrame:
    """Not-null and unique tests of one column as a two-row report, computed
    by two aggregations without collecting anything to the driver."""
    nulls = df.agg(F.count_if(F.col(col).isNull()).alias("failures")).select(
        F.lit("not_null").alias("test"), "failures"
    )
    dups = check_unique(df, col).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test"), "failures"
    )
    return nulls.unionByName(dups).select(
        "test", F.lit(model).alias("model"), F.lit(col).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "integer"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "number"
    if isinstance(dtype, T.DateType):
        return "date"
    return "text"


def _as_text(col: Column, kind: str) -> Column:
    if kind == "timestamp":
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def schema_profile(df: DataFrame) -> DataFrame:
    """Derive a contract from data: per column its kind, null count,
    nullability and least and greatest non-null value as text.

    One aggregation pass computes every column's statistics; the single result
    row is then unpivoted to one row per column.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = _kind(f.dataType)
        aggs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(kind).alias("kind"),
                F.count_if(c.isNull()).alias("null_count"),
                _as_text(F.min(c), kind).alias("min_value"),
                _as_text(F.max(c), kind).alias("max_value"),
            )
        )
    stats = df.agg(F.array(*aggs).alias("cols"))
    return stats.select(F.inline("cols")).select(
        "column_name", "kind", (F.col("null_count") > 0).alias("nullable"),
        F.col("null_count").cast("bigint").alias("null_count"), "min_value", "max_value",
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; untyped nulls take the other side's type."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def table_tests(tables: dict[str, DataFrame], tests: list[tuple[str, str, str]]) -> DataFrame:
    """One report row per (table, column, test), test being ``not_null`` or
    ``unique``: the failures, as rows or as repeated values, and whether there
    are none."""
    reports = []
    for table, col, test in tests:
        if test == "not_null":
            failures = tables[table].agg(F.count_if(F.col(col).isNull()).alias("failures"))
        else:
            failures = check_unique(tables[table], col).agg(F.count(F.lit(1)).alias("failures"))
        reports.append(failures.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(test).alias("test"),
            F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed"),
        ))
    return reduce(DataFrame.unionByName, reports)
