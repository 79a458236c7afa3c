"""Text normalisation as native Spark column expressions.

Accent folding is a character table derived from Unicode decomposition, applied
with ``translate`` (one character to one) after ``replace`` for the letters that
expand to two characters.  Everything runs inside whole-stage codegen; no UDF.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that do not decompose into a base letter plus marks, with the
# ASCII text they transliterate to.
LATIN_EXTRAS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D",
    "ł": "l", "Ł": "L", "þ": "th", "Þ": "Th", "ı": "i", "ħ": "h", "Ħ": "H",
    "ŧ": "t", "Ŧ": "T", "ĸ": "q", "ŋ": "ng", "Ŋ": "NG", "ſ": "s",
}

# Typographic punctuation and spaces with their ASCII counterparts.
PUNCTUATION_EXTRAS = {
    "‘": "'", "’": "'", "‚": ",", "‛": "'",
    "“": '"', "”": '"', "„": ",,", "«": "<<", "»": ">>",
    "–": "-", "—": "-", "−": "-", "…": "...",
    " ": " ", " ": " ", " ": " ", "´": "'", "ʼ": "'",
    "º": "o", "ª": "a",
}

# Code point ranges scanned for decomposable Latin letters: Latin-1 Supplement,
# Latin Extended-A and -B, and Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x0250), (0x1E00, 0x1F00))

# Characters Python's str.strip() removes beyond Java's Unicode \s.
_EXTRA_SPACE = "\\x1c-\\x1f"
_STRIP_RE = rf"(?U)^[\s{_EXTRA_SPACE}]+|[\s{_EXTRA_SPACE}]+$"


# Accents written as marks of their own after a Latin letter.
MARKS_RE = "(?<=[A-Za-z])[\u0300-\u036f]+"


@functools.lru_cache(maxsize=1)
def fold_tables() -> tuple[dict[str, str], str, str]:
    """Return (expansions, translate_from, translate_to) for Latin folding."""
    single: dict[str, str] = {}
    expand: dict[str, str] = {}
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFKD", ch)
            base = "".join(c for c in decomposed if not unicodedata.combining(c))
            if base == ch or not base or not base.isascii():
                continue
            if len(base) == 1:
                single[ch] = base
            else:
                expand[ch] = base
    for ch, out in {**LATIN_EXTRAS, **PUNCTUATION_EXTRAS}.items():
        single.pop(ch, None)
        if len(out) == 1:
            single[ch] = out
        else:
            expand[ch] = out
    src = "".join(single)
    dst = "".join(single[c] for c in src)
    return expand, src, dst


def fold_python(text: str) -> str:
    """Python twin of :func:`ascii_fold`, used for column names on the driver."""
    expand, src, dst = fold_tables()
    for ch, out in expand.items():
        text = text.replace(ch, out)
    return re.sub(MARKS_RE, "", text.translate(str.maketrans(src, dst)))


def ascii_fold(col: Column | str) -> Column:
    """Transliterate Latin letters to ASCII: accents go, ``ß`` becomes ``ss``.

    Accents written as combining marks go too.  Letters of other scripts are
    left unchanged, and plain ASCII text passes untouched.
    """
    c = F.col(col) if isinstance(col, str) else col
    expand, src, dst = fold_tables()
    folded = c
    for ch, out in expand.items():
        folded = F.replace(folded, F.lit(ch), F.lit(out))
    folded = F.regexp_replace(F.translate(folded, src, dst), MARKS_RE, "")
    return F.when(c.rlike(r"[^\x00-\x7F]"), folded).otherwise(c)


def strip_whitespace(col: Column | str) -> Column:
    """Remove surrounding whitespace of any kind (spaces, tabs, newlines)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_RE, "")


def strip_punctuation(col: Column | str) -> Column:
    """Delete every character that is neither a word character nor whitespace.

    ``(?U)`` makes ``\\w`` and ``\\s`` Unicode-aware, so letters outside ASCII
    that survive folding are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)[^\w\s]", "")


def clean_text(col: Column | str, final_strip: bool = False) -> Column:
    """Value cleaning: fold accents, strip, upper-case, delete punctuation.
    Nulls stay null.  ``final_strip`` strips again what then stands free."""
    c = strip_punctuation(F.upper(strip_whitespace(ascii_fold(col))))
    return strip_whitespace(c) if final_strip else c


def normalize_name_python(name: str) -> str:
    """A safe column name: folded, stripped, in lower case, and ``_`` for
    whatever is no ASCII letter, digit or underscore."""
    return re.sub("[^a-z0-9_]", "_", fold_python(name).strip().lower())


def normalize_name(col: Column | str) -> Column:
    """Column-expression twin of :func:`normalize_name_python`."""
    c = strip_whitespace(ascii_fold(col))
    return F.regexp_replace(F.lower(c), "[^a-z0-9_]", "_")
