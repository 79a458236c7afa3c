"""Table cleaning: column names and text values, chainable with ``df.transform``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenaria.functions.text import clean_text, normalize_name_python

def normalized_names(names: list[str]) -> list[str]:
    """Normalise all names; raise when two different ones collide."""
    raw_of: dict[str, str] = {}
    for raw in names:
        other = raw_of.setdefault(normalize_name_python(raw), raw)
        if other != raw:
            raise ValueError(f"column names {other!r} and {raw!r} both normalise to {normalize_name_python(raw)!r}")
    return [normalize_name_python(n) for n in names]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Give every column a safe name.  A collision raises."""
    return df.toDF(*normalized_names(df.columns))


def _text_columns(df: DataFrame, cols: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, T.StringType)]


def normalize_values(df: DataFrame, cols: list[str] | None = None, final_strip: bool = False) -> DataFrame:
    """Clean the text of all (or the listed) string columns in one projection.
    Other columns are left alone; nulls stay null."""
    targets = _text_columns(df, cols or df.columns)
    return df.withColumns({c: clean_text(F.col(f"`{c}`"), final_strip) for c in targets})


def normalize_values_except(df: DataFrame, keep: list[str]) -> DataFrame:
    """Clean every string column not listed in ``keep``, then strip again so
    whitespace exposed by punctuation removal goes too.  Unknown names in
    ``keep`` are ignored."""
    return normalize_values(df, [c for c in df.columns if c not in keep], final_strip=True)
