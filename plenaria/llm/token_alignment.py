"""Which tokens of two tokenizers cover the same text.

Both tokenizers encode a text; their tokens are laid on the text's bytes.  An
as-of merge finds, for each token's start, the other side's token that covers
it.  Done in both directions this gives every overlap.  Where two overlapping
tokens end together, the text can be cut for both sides; the pieces between
cuts are groups, and every token of a group is linked with all of the other
side's tokens in it.

Link counts, over the whole corpus, tell which token of the other vocabulary
stands for a token most often.

Rows: a text has no tokens if it is null or empty, or if the tokens of either
side do not spell it byte for byte (a tokenizer may drop or replace
characters).  Repeated rows each count as documents.  Other columns are
ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.config import run_dir
from plenaria.llm.byte_bpe import byte_encoding, token_bytes
from plenaria.llm.words import text_groups

SPACE = "▁"  # how a piece vocabulary writes a space
MANY_LINKS = 1 << 12  # groups with more links are counted by distinct ids first

ALIGNED_SCHEMA = (
    "id long, n_a long, n_b long, n_groups long, groups string, chunk long, pairs array<long>, times array<long>"
)


class Side:
    """One tokenizer: encodes texts to arrays of ids, and knows each id's bytes.
    A ``lossless`` one spells every text."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], pieces: list[bytes], lossless: bool = False):
        self.encode = encode
        self.pieces = pieces
        self.lossless = lossless
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return self.lossless or b"".join(map(self.pieces.__getitem__, ids.tolist())) == text


def byte_side(tokenizer_json: str) -> Side:
    encoding = byte_encoding(tokenizer_json, with_special=False)
    known = token_bytes(tokenizer_json)
    pieces = [known.get(i, b"") for i in range(max(known) + 1)]
    return Side(lambda texts: [encoding.encode_to_numpy(" " + t).astype(np.int64) for t in texts], pieces, lossless=True)


def piece_side(model: bytes) -> Side:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spelled(i: int) -> bytes:
        piece = processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in processor.encode(texts, num_threads=1)]

    return Side(encode, [spelled(i) for i in range(processor.get_piece_size())])


@lru_cache(maxsize=2)
def sides(tokenizer_json: str, model: bytes) -> tuple[Side, Side]:
    return byte_side(tokenizer_json), piece_side(model)


def vocabulary_size(piece_model: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()


def token_frame(ids: list[np.ndarray], side: Side, name: str) -> pd.DataFrame:
    """One row per token of a batch: its document, and its place in the
    documents' texts laid end to end."""
    every = np.concatenate([np.empty(0, np.int64), *ids])
    ends = side.lengths[every].cumsum()
    document = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    return pd.DataFrame({"document": document, "start": ends - side.lengths[every], f"{name}_end": ends, name: np.arange(len(every)), f"{name}_id": every})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair of tokens that share a byte, as their row numbers ``a`` and
    ``b`` and their ends."""
    key, of_a, of_b = ["document", "start"], ["a", "a_end"], ["b", "b_end"]
    covering_b = pd.merge_asof(a[key + of_a], b[key + of_b], on="start", by="document")
    covering_a = pd.merge_asof(b[key + of_b], a[key + of_a], on="start", by="document")
    # Tokens that start together were found by the first merge already.
    new = covering_a["start"].to_numpy() != a["start"].to_numpy()[covering_a["a"].to_numpy()]
    return pd.concat([covering_b[of_a + of_b], covering_a.loc[new, of_a + of_b]], ignore_index=True)


def closing(tokens: int, rows: pd.Series) -> np.ndarray:
    closes = np.zeros(tokens, bool)
    closes[rows] = True
    return closes


def spans(sizes: np.ndarray) -> np.ndarray:
    """0 .. size-1 for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)


def linked_pairs(a: pd.DataFrame, b: pd.DataFrame, a_group: np.ndarray, b_group: np.ndarray, groups: int, width: int) -> pd.DataFrame:
    """Distinct linked id pairs per document, ``a_id * width + b_id``, with
    the number of their links."""
    n_a, n_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    large = n_a * n_b > MANY_LINKS
    small = ~large[a_group]
    per_token = n_b[a_group[small]]
    first_b = (n_b.cumsum() - n_b)[a_group[small]]
    b_rows = np.repeat(first_b, per_token) + spans(per_token)
    document = np.repeat(a["document"].to_numpy()[small], per_token)
    pair = np.repeat(a["a_id"].to_numpy()[small] * width, per_token) + b["b_id"].to_numpy()[b_rows]
    # Sorting one number is much faster than grouping by two.
    step = int(pair.max(initial=0)) + 1
    keys, times = np.unique(document * step + pair, return_counts=True)
    found = pd.DataFrame({"document": keys // step, "pair": keys % step, "times": times})
    if not large.any():
        return found
    # Rows of ids that repeat within a large group are multiplied by counts.
    of_a = a[["document", "a_id"]].assign(group=a_group)[~small].value_counts().reset_index(name="n_a")
    of_b = b[["b_id"]].assign(group=b_group)[large[b_group]].value_counts().reset_index(name="n_b")
    both = of_a.merge(of_b, on="group")
    both = both.assign(pair=both["a_id"] * width + both["b_id"], times=both["n_a"] * both["n_b"])
    joined = pd.concat([found, both[["document", "pair", "times"]]])
    return joined.groupby(["document", "pair"], as_index=False)["times"].sum()


def group_texts(a: pd.DataFrame, b: pd.DataFrame, a_closes: np.ndarray, b_closes: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int, documents: int) -> list[str]:
    """Per document its groups as ``a1,a2|b1;a3|b2,b3`` with ids in order."""
    n_a, n_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    words = np.empty(len(a) + len(b), object)
    # A token stands behind all tokens of earlier groups, and b behind a.
    words[np.arange(len(a)) + (n_b.cumsum() - n_b)[a_group]] = written(a["a_id"].to_numpy(), a_closes, "|")
    words[np.arange(len(b)) + n_a.cumsum()[b_group]] = written(b["b_id"].to_numpy(), b_closes, ";")
    sizes = np.bincount(a["document"], minlength=documents) + np.bincount(b["document"], minlength=documents)
    ends = sizes.cumsum()
    return ["".join(words[end - size : end])[:-1] for size, end in zip(sizes, ends)]


_NUMBERS: dict[str, np.ndarray] = {}


def written(ids: np.ndarray, closes: np.ndarray, last: str) -> np.ndarray:
    """Each id in decimal with a comma behind it, or ``last`` where it closes a group."""
    top = int(ids.max(initial=0)) + 1
    for sign in (",", last):
        if len(_NUMBERS.get(sign, ())) < top:
            _NUMBERS[sign] = np.array([f"{i}{sign}" for i in range(top)], object)
    out = _NUMBERS[","][ids]
    out[closes] = _NUMBERS[last][ids[closes]]
    return out


def align_texts(texts: list[str], side_a: Side, side_b: Side) -> pd.DataFrame:
    """One row per text: token and group counts, groups, and linked pairs."""
    none = np.empty(0, np.int64)
    a_ids, b_ids = side_a.encode(texts), side_b.encode(texts)
    for i, text in enumerate(texts):
        spelled = f" {text}".encode()
        if not (text and side_a.spells(a_ids[i], spelled) and side_b.spells(b_ids[i], spelled)):
            a_ids[i] = b_ids[i] = none
    a, b = token_frame(a_ids, side_a, "a"), token_frame(b_ids, side_b, "b")
    together = overlaps(a, b)
    together = together[together["a_end"] == together["b_end"]]
    a_closes, b_closes = closing(len(a), together["a"]), closing(len(b), together["b"])
    a_group, b_group = a_closes.cumsum() - a_closes, b_closes.cumsum() - b_closes
    groups = int(a_closes.sum())
    pairs = linked_pairs(a, b, a_group, b_group, groups, len(side_b.pieces))
    cuts = np.searchsorted(pairs["document"].to_numpy(), np.arange(1, len(texts)))
    return pd.DataFrame({
        "n_a": [len(i) for i in a_ids],
        "n_b": [len(i) for i in b_ids],
        "n_groups": np.bincount(a["document"][a_closes], minlength=len(texts)),
        "groups": group_texts(a, b, a_closes, b_closes, a_group, b_group, groups, len(texts)),
        "pairs": np.split(pairs["pair"].to_numpy(), cuts),
        "times": np.split(pairs["times"].to_numpy(), cuts),
    })


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens of a byte-level vocabulary (side a, given as a
    JSON file of the tokenizers library; a space is put before the text) and a
    sentencepiece model (side b, which puts it itself).

    Per row: ``id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` written as
    ``a1,a2|b1;a3|b2,b3``, and the distinct linked id pairs (``pairs``, each
    a's id times b's vocabulary size plus b's id) with the number of their
    links (``times``).  ``chunk`` numbers the rows worked on together."""
    with open(byte_vocabulary, encoding="utf-8") as f, open(piece_model, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = sides(*shared.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in text_groups(batch.column(1)):
                found = align_texts(texts, side_a, side_b)
                found.insert(0, "id", batch.column(0).slice(start, len(texts)).to_pandas(types_mapper=pd.ArrowDtype))
                found["chunk"] = chunk
                chunk += 1
                yield pa.RecordBatch.from_pandas(found[[f.name for f in ARROW_SCHEMA]], ARROW_SCHEMA, preserve_index=False)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, ALIGNED_SCHEMA)


ARROW_SCHEMA = pa.schema([
    ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
    ("chunk", pa.int64()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])


def pair_counts(aligned: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """How many rows of a chunk hold each pair, and per pair how many rows of
    the corpus do (``held``) and whether no pair of the same a is held by more
    (``best``).  ``width`` is b's vocabulary size."""
    by_chunk = aligned.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count(F.lit(1)).alias("rows"))
    held = by_chunk.groupBy("pair").agg(F.sum("rows").alias("held"))
    # At most one row for each id of b.
    of_a = Window.partitionBy(F.expr(f"pair div {width}"))
    return by_chunk, held.withColumn("best", F.col("held") == F.max("held").over(of_a))


def score_links(aligned: DataFrame, width: int) -> DataFrame:
    """``id`` and the kept columns of stored rows of ``align_tokenizers``, with
    ``n_links``, ``n_best`` (links whose pair is among the most frequent of its
    a) and ``count_sum`` (the links' row counts added up).

    Counts travel back to the rows by chunk: a chunk's distinct pairs are far
    fewer than those of its rows together."""
    by_chunk, held = pair_counts(aligned, width)
    figures = by_chunk.join(held, "pair").select(F.col("chunk").alias("of_chunk"), "pair", "held", "best")
    kept = [f for f in aligned.schema.fields if f.name not in ("chunk", "pairs", "times")]

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        known, held, best = (counts[c].to_numpy()[order] for c in ("pair", "held", "best"))
        out = {f.name: rows[f.name] for f in kept}
        pairs, times = rows["pairs"].combine_chunks(), rows["times"].combine_chunks().flatten().to_numpy()
        row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        at = np.searchsorted(known, pairs.flatten().to_numpy())
        for name, value in (("n_links", times), ("n_best", times * best[at]), ("count_sum", times * held[at])):
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, row, value)
            out[name] = pa.array(total)
        return pa.table(out)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_links long", "n_best long", "count_sum long"])
    return aligned.groupBy("chunk").cogroup(figures.groupBy("of_chunk")).applyInArrow(score, schema)


def stored(aligned: DataFrame) -> DataFrame:
    """``aligned`` written to the shared folder and read back, so that texts are
    encoded once."""
    folder = run_dir(aligned.sparkSession, "token-alignment")
    aligned.write.parquet(folder)
    return aligned.sparkSession.read.parquet(folder)
