"""Reshaping: flatten nested records, unpivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(dtype: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out = []
    for f in dtype.fields:
        path = prefix + (f.name,)
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaves(f.dataType, path))
        else:
            out.append(path)
    return out


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Recursively flatten struct columns into ``parent.child`` columns in one
    ``select``; arrays and maps stay whole, absent fields are null."""
    cols: list[Column] = []
    for path in _leaves(df.schema):
        c = F.col(f"`{path[0]}`")
        for part in path[1:]:
            c = c.getField(part)
        cols.append(c.alias(sep.join(path)))
    return df.select(*cols)


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows whose key columns are null (or NaN)."""
    return df.na.drop(subset=keys)


def unpivot_wide(
    df: DataFrame, ids: list[str], values: list[str], var_name: str, value_name: str
) -> DataFrame:
    """Wide to long, keeping null values."""
    return df.unpivot(ids, values, var_name, value_name)


def unpivot_dynamic_keys(
    df: DataFrame, map_col: str, keys_col: str, var_name: str, value_name: str,
    value_of=lambda entry: entry,
) -> DataFrame:
    """Dense unpivot of a map column against a per-row key set.

    Each row emits one output row per element of ``keys_col`` (an array), with
    the map's value for that key, or null where absent.  The key set travels
    with the row, so no join or shuffle is needed and the schema stays fixed
    as keys are added.
    """
    cell = F.transform(
        F.col(keys_col),
        lambda k: F.struct(k.alias(var_name), value_of(F.try_element_at(F.col(map_col), k)).alias(value_name)),
    )
    keep = [c for c in df.columns if c not in (map_col, keys_col)]
    return df.select(*keep, F.inline(cell))
