"""Exact duplicates of texts, white space aside.

Texts are grouped by a 128-bit content hash together with the text itself, so
unequal texts that share a hash stay apart.  Partial aggregation reduces the
copies within each task before the shuffle, so a text with any number of
copies costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _digests(docs: DataFrame, id_col: str, text_col: str, content_hash: Callable[[Column], Column]) -> DataFrame:
    """Per row: the whole row, its id and length, the text without white space
    and the two digests that name its group once the texts are left behind."""
    text = F.col(text_col).cast("string")
    return docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.length(F.coalesce(text, F.lit(""))).cast("long").alias("n_chars"),
        without_white_space(text).alias("plain"),
    ).select("*", content_hash(F.col("plain")).alias("hash"), F.sha2("plain", 256).alias("text_sha256"))


def _repeated_texts(digests: DataFrame) -> DataFrame:
    """Per text with several rows: its digests, the id and length of the row
    that stays, how many rows share both, and the number of rows.

    Written to the checkpoint folder: joins with it then read two plain
    shuffles, which adaptive execution may split where a text has many rows."""
    by_length = digests.groupBy("hash", "plain", "n_chars").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("rows")
    )
    # Longest first, then the smallest id; rows without an id come last.
    order = F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"))
    return (
        by_length.select("hash", F.sha2("plain", 256).alias("text_sha256"), "n_chars", "id", "rows")
        .groupBy("hash", "text_sha256")
        .agg(F.min_by(F.struct("id", "n_chars"), order).alias("keep"), F.sum("rows").alias("group_size"))
        .where("group_size > 1")
        .checkpoint(eager=True)
    )


def _stays() -> Column:
    return F.col("keep").isNull() | (
        F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("n_chars") == F.col("keep.n_chars"))
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space).

    Of equal texts the longest original stays, of those the one with the
    smallest id; a null id ranks last.  Null and empty texts are equal to each
    other.  A row that repeats both id and length of the one that stays is
    marked as kept too; ``drop_exact_duplicates`` leaves one of them.  Other
    columns are ignored.  An empty table gives an empty result."""
    digests = _digests(docs, id_col, text_col, content_hash)
    groups = _repeated_texts(digests)
    return (
        digests.select("id", "n_chars", "hash", "text_sha256")
        .join(groups, ["hash", "text_sha256"], "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            _stays().alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per class of equal texts, chosen as in
    ``exact_duplicates``, and all columns.  Of rows that repeat the chosen
    row's id and length, any one stays."""
    digests = _digests(docs, id_col, text_col, F.md5)
    groups = _repeated_texts(digests)
    kept = digests.drop("plain").join(groups, ["hash", "text_sha256"], "left").where(_stays())
    # Only an id that occurs in several rows can stay twice for one text.
    repeated = docs.groupBy(F.col(id_col).alias("again")).count().where("count > 1").select("again").checkpoint(eager=True)
    if not repeated.isEmpty():
        has_repeated_id = F.col("id").eqNullSafe(F.col("again"))
        once = kept.join(repeated, has_repeated_id, "left_anti")
        several = kept.join(repeated, has_repeated_id, "left_semi")
        kept = once.unionByName(several.dropDuplicates(["hash", "text_sha256"]))
    return kept.select("row.*")
