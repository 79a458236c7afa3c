"""Staged one-member ``;`` CSV files held as text in a table column.

A text is split once at its quotes.  Every other piece then lies outside quoted
fields, and only there do line breaks and semicolons separate records and fields.
They are replaced by control signs, at which the rejoined text is split, so each
text is read a fixed number of times, whatever its length.  Enclosing quotes are
then removed and doubled quotes become one.  Everything runs as built-in
expressions, inside the task that reads the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.config import spread
from plenaria.functions.scalars import leading_digits_key
from plenaria.functions.text import normalize_name

# The signs that stand for separators.  Where a text holds one of them itself, it
# is written as the escape sign and a letter while the text is being split.
_ESCAPE, _RECORD_END, _FIELD_END = "\x1b", "\x1e", "\x1f"
_ESCAPED = ((_ESCAPE, _ESCAPE + "e"), (_RECORD_END, _ESCAPE + "r"), (_FIELD_END, _ESCAPE + "f"))


def _escaped(text: Column) -> Column:
    for sign, written in _ESCAPED:
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    for sign, written in reversed(_ESCAPED):
        text = F.replace(text, F.lit(written), F.lit(sign))
    return text


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner ones."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_records(content: Column) -> Column:
    """Array of CSV records, each an array of its fields as written; one final
    line break adds no record."""

    def separated(piece: Column, i: Column) -> Column:
        outside = F.translate(F.replace(piece, F.lit("\r\n"), F.lit("\n")), "\n;", _RECORD_END + _FIELD_END)
        return F.when(i % 2 == 0, outside).otherwise(piece)

    marked = F.array_join(F.transform(F.split(_escaped(content), '"'), separated), '"')
    whole = F.when(F.endswith(marked, F.lit(_RECORD_END)), F.substring(marked, F.lit(1), F.length(marked) - 1)).otherwise(marked)
    return F.transform(F.split(whole, _RECORD_END), lambda r: F.transform(F.split(r, _FIELD_END), lambda f: _unescaped(f)))


def field_values(fields: Column) -> Column:
    """Values of one record's fields; empty fields become null."""
    return F.transform(fields, lambda f: F.nullif(unquote(f), F.lit("")))


def parsed_files(files: DataFrame) -> DataFrame:
    """Per file: ``header`` (names as written) and ``lines`` (array of field
    arrays, one per data line)."""
    recs = spread(files).withColumn("_recs", split_records(F.col("content")))
    return recs.select(
        "file_id", "file_name", "written_at",
        F.transform(F.col("_recs")[0], unquote).alias("header"),
        F.transform(F.slice(F.col("_recs"), 2, F.greatest(F.size("_recs") - 1, F.lit(0))), field_values).alias("lines"),
    )


def staged_file_keys(files: DataFrame) -> DataFrame:
    return files.select("file_id", "file_name", leading_digits_key("file_name").alias("member_key"))


def csv_fields(files: DataFrame) -> DataFrame:
    """One row per data line and header field: file_id, line_no (1-based),
    field (the header name as written) and value (null when empty or missing)."""
    parsed = parsed_files(files)
    lines = parsed.select("file_id", "header", F.posexplode("lines").alias("_i", "_vals"))
    return lines.select(
        "file_id",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        F.inline(
            F.transform(
                F.col("header"),
                lambda h, j: F.struct(h.alias("field"), F.try_element_at(F.col("_vals"), j + 1).alias("value")),
            )
        ),
    )


def bound_lines(files: DataFrame) -> DataFrame:
    """One row per data line with a ``fields`` map from normalised header name
    to value, so columns bind by name and never by position.  The map is null
    where a header names a column twice."""
    parsed = parsed_files(files)
    lines = parsed.select(
        "file_id", "file_name", "header", F.posexplode("lines").alias("_i", "_vals")
    )
    names = F.transform(F.col("header"), lambda h: normalize_name(h))
    padded = F.transform(F.col("header"), lambda h, j: F.try_element_at(F.col("_vals"), j + 1))
    return lines.select(
        "file_id", "file_name",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        F.when(F.size(F.array_distinct(names)) == F.size(names), F.map_from_arrays(names, padded)).alias("fields"),
    )


def layout_check(files: DataFrame, expected: list[str]) -> DataFrame:
    """Compare each file's header with the expected names, in order."""
    parsed = parsed_files(files)
    exp = F.array(*[F.lit(e) for e in expected])
    return parsed.select(
        "file_id",
        (F.col("header") == exp).alias("matches"),
        F.filter(exp, lambda e: ~F.array_contains(F.col("header"), e)).alias("missing"),
        F.filter(F.col("header"), lambda h: ~F.array_contains(exp, h)).alias("extra"),
        F.size("lines").cast("int").alias("data_lines"),
    )


def header_names(files: DataFrame) -> DataFrame:
    """Distinct header names over all files, with their normalised form."""
    parsed = parsed_files(files)
    return parsed.select(F.explode("header").alias("raw_name")).distinct().select(
        "raw_name", normalize_name(F.col("raw_name")).alias("normalized")
    )
