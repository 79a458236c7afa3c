"""Scalar column functions of the warehouse: ids, dates, links and rounding.

All are built-in Spark expressions, so they stay JVM-side and inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Social platforms recognised in member links, in output order, with the word
# a link must contain (case-sensitive).
LINK_PLATFORMS = (
    ("redesocial_x_twitter", "twitter"),
    ("redesocial_instagram", "instagram"),
    ("redesocial_facebook", "facebook"),
    ("redesocial_youtube", "youtube"),
)

DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
INTEGER_TEXT_RE = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pad_identifier(col: Column | str, width: int = 11, min_len: int = 9) -> Column:
    """Restore lost leading zeros: text of ``min_len`` to ``width - 1``
    characters is left-padded with zeros to ``width``; other lengths pass."""
    s = _c(col).cast("string")
    return F.when(F.length(s).between(min_len, width - 1), F.lpad(s, width, "0")).otherwise(s)


def list_text_clean(col: Column | str) -> Column:
    """``['a', 'b']`` becomes ``a, b``: brackets and single quotes deleted."""
    return F.translate(_c(col), "[]'", "")


def split_to_columns(col: Column | str, n: int = 4, sep: str = ",") -> list[Column]:
    """The first ``n`` separator-delimited parts, space-trimmed; a missing part
    is the empty string and null stays null."""
    s = _c(col)
    return [F.trim(F.split_part(s, F.lit(sep), F.lit(i))) for i in range(1, n + 1)]


def classify_links(parts: list[Column]) -> dict[str, Column]:
    """For each platform, the first of ``parts`` containing its word, else null."""
    out = {}
    for name, word in LINK_PLATFORMS:
        expr = F.lit(None).cast("string")
        for part in reversed(parts):
            expr = F.when(F.instr(part, word) > 0, part).otherwise(expr)
        out[name] = expr
    return out


def classify_link_array(col: Column | str, n: int = 4) -> dict[str, Column]:
    """Platform links from an array of URLs: its first ``n`` elements, trimmed."""
    arr = F.transform(F.slice(_c(col), 1, n), lambda x: F.trim(x))

    def containing(word: str):
        return lambda x: F.instr(x, word) > 0

    return {name: F.get(F.filter(arr, containing(word)), 0) for name, word in LINK_PLATFORMS}


def parse_date(col: Column | str, strict: bool = False) -> Column:
    """Year-month-day text with one- or two-digit month and day to DATE.

    With ``strict`` an impossible date fails the query; otherwise it is null.
    """
    if strict:
        return F.to_date(_c(col), "yyyy-M-d")
    return F.try_to_date(_c(col), "yyyy-M-d")


def cast_int_rounded(col: Column | str) -> Column:
    """Round to the nearest integer with ties to even, then cast to INT."""
    return F.bround(_c(col).cast("double"), 0).cast("int")


def quarter_start(col: Column | str) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(_c(col), "quarter")


def leading_digits_key(col: Column | str) -> Column:
    """The leading run of decimal digits as BIGINT; null when there is none."""
    return F.regexp_substr(_c(col), F.lit("^[0-9]+")).try_cast("bigint")


def whole_number(col: Column | str) -> Column:
    """Text or number to BIGINT when it denotes a whole number, else null.

    ``'12'`` and ``'12.0'`` give 12; ``'12.5'`` and ``'abc'`` give null.
    """
    d = _c(col).cast("string").try_cast("decimal(38,9)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def integer_text(col: Column | str) -> Column:
    """BIGINT of integer text (surrounding spaces allowed), else null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(INTEGER_TEXT_RE), t.try_cast("bigint"))


def trimmed_int(col: Column | str) -> Column:
    """Integer text to INT, surrounding whitespace ignored; null otherwise."""
    return F.trim(_c(col)).try_cast("int")


def is_json_object(col: Column | str) -> Column:
    """True when the whole text is one JSON object, false otherwise.

    As the only element of a list, an object followed by anything else is
    malformed or one of several."""
    alone = F.from_json(F.concat(F.lit("["), _c(col), F.lit("]")), "array<struct<_:string>>")
    return F.coalesce(
        F.json_object_keys(_c(col)).isNotNull() & (F.size(alone) == 1) & alone[0].isNotNull(), F.lit(False)
    )


def is_success(status: Column | str) -> Column:
    return F.coalesce(_c(status).between(200, 299), F.lit(False))


def extract_date_text(col: Column | str) -> Column:
    """The first ``YYYY-MM-DD`` inside the text, or null."""
    return F.regexp_substr(_c(col), F.lit(DATE_RE))
