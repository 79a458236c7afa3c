"""Packing documents into training windows, each next to its lexical neighbours.

The corpus is packed in shards, runs of about two million tokens within one
task.  Each shard has an inverted index with BM25 weights, whose document
frequencies cover the whole corpus.  A window begins with a seed document; the
index returns the seed's most similar documents that are not used yet, and they
fill the window in that order.  The last one is cut at the window's end, and
what is left of it is the next window's seed.

What remains at the end of a shard is cut into lengths that are powers of two.
These need no padding, so no window has any.

Rows: a null or empty text is a document of the end token alone.  Repeated rows
are packed each; null ids stay null.  Other columns are ignored.  An empty table
gives an empty result.  A document longer than a window fills as many as it needs.

Neighbours come from a document's own shard.  Texts stay where they were read:
to bring related documents together, sort the table by topic or site first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.config import run_dir
from plenaria.llm.byte_bpe import byte_encoding
from plenaria.llm.words import text_groups

SHARD_TOKENS = 1 << 21
TERM_SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # the usual k1 and b of BM25
PIECE_SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def spans(sizes: np.ndarray) -> np.ndarray:
    """0 .. size-1 for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)


def distinct_terms(documents: list[np.ndarray], vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, token and count of each distinct token of a document."""
    lengths = [len(d) for d in documents]
    keys = np.repeat(np.arange(len(documents)) * vocabulary, lengths) + np.concatenate(documents)
    keys, counts = np.unique(keys, return_counts=True)
    return keys // vocabulary, keys % vocabulary, counts


def rarity(held: np.ndarray) -> np.ndarray:
    """BM25's weight of each token, given how many documents hold it.  Tokens
    that half of all documents hold tell nothing and weigh zero."""
    documents = held.max(initial=0)  # each document holds the end token
    return np.maximum(0, np.log((documents - held + 0.5) / (held + 0.5)))


class LexicalIndex:
    """Inverted index over the documents of a shard."""

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray):
        of, terms, counts = distinct_terms(documents, len(weights))
        lengths = np.array([len(d) for d in documents])
        relative = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / lengths.mean()
        scores = weights[terms] * counts * (TERM_SATURATION + 1) / (counts + TERM_SATURATION * relative[of])
        telling = scores > 0
        of, self._terms, scores = of[telling], terms[telling], scores[telling]
        self._of_document = np.searchsorted(of, np.arange(len(documents) + 1))
        by_term = np.argsort(self._terms, kind="stable")
        self._documents, self._scores = of[by_term], scores[by_term]
        self._sizes = np.bincount(self._terms, minlength=len(weights))
        self._starts = self._sizes.cumsum() - self._sizes

    def scores(self, document: int) -> np.ndarray:
        """BM25 score of every document for the terms of one."""
        terms = self._terms[self._of_document[document] : self._of_document[document + 1]]
        sizes = self._sizes[terms]
        at = np.repeat(self._starts[terms], sizes) + spans(sizes)
        return np.bincount(self._documents[at], self._scores[at], len(self._of_document) - 1)


def neighbour_order(documents: list[np.ndarray], weights: np.ndarray, window: int) -> list[int]:
    """The documents in the order in which they fill windows."""
    index = LexicalIndex(documents, weights)
    used = np.zeros(len(documents), bool)
    order: list[int] = []
    end, first = 0, 0

    def take(document: int) -> None:
        nonlocal end
        used[document] = True
        order.append(document)
        end += len(documents[document])

    while len(order) < len(documents):
        if end % window == 0:
            while used[first]:
                first += 1
            take(first)
        room_ends = -(-end // window) * window
        if end == room_ends or len(order) == len(documents):
            continue
        scores = index.scores(order[-1])
        scores[used] = -1
        while end < room_ends and len(order) < len(documents):
            best = int(scores.argmax())
            scores[best] = -1
            take(best)
    return order


def sequence_starts(tokens: int, window: int) -> np.ndarray:
    """Where sequences begin: whole windows, then falling powers of two."""
    whole, rest = divmod(tokens, window)
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.concatenate([np.arange(whole) * window, whole * window + np.cumsum([0, *powers])[: len(powers)]]).astype(np.int64)


def pack_shard(keys: list[int | None], documents: list[np.ndarray], weights: np.ndarray, window: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of a shard's documents, and the number of the next sequence."""
    order = neighbour_order(documents, weights, window)
    lengths = np.array([len(documents[d]) for d in order])
    tokens = np.concatenate([documents[d] for d in order]).astype("<u4")
    starts, sequences = lengths.cumsum() - lengths, sequence_starts(len(tokens), window)
    pieces = np.union1d(starts, sequences)
    of = np.searchsorted(starts, pieces, "right") - 1
    sequence = np.searchsorted(sequences, pieces, "right") - 1
    ends = np.append(pieces[1:], len(tokens))
    places = pa.py_buffer(np.append(pieces, len(tokens)).astype("<i4") * 4)
    columns = {
        "id": pa.array([keys[order[i]] for i in of], pa.int64()),
        "start": pieces - starts[of],
        "length": ends - pieces,
        "ids": pa.Array.from_buffers(pa.binary(), len(pieces), [None, places, pa.py_buffer(tokens)]),
        "doc_tokens": lengths[of],
        "sequence_id": first_sequence + sequence,
        "offset": pieces - sequences[sequence],
    }
    return pa.RecordBatch.from_pydict(columns), first_sequence + len(sequences)


def encode_documents(docs: DataFrame, byte_vocabulary: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and token ``ids`` (4 bytes each, little-endian) with the end token.
    Special tokens' strings in a text are those tokens."""
    with open(byte_vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = byte_encoding(shared.value, with_special=True).encode_to_numpy, np.uint32(end_id).tobytes()
        for batch in batches:
            for start, texts in text_groups(batch.column(1)):
                ids = [encode(t, allowed_special="all").astype("<u4").tobytes() + end for t in texts]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(ids, pa.binary())], ["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, ids binary")


def unpacked(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(x.as_buffer(), "<u4") for x in column)


def document_frequencies(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How many documents hold each token; at most one row per token reaches
    the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                _, terms, _ = distinct_terms(list(unpacked(batch.column(0).slice(start, 1000))), vocabulary)
                held += np.bincount(terms, minlength=vocabulary)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": terms, "held": held[terms]})

    held = np.zeros(vocabulary, np.int64)
    for r in encoded.select("ids").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).collect():
        held[r["term"]] = r["held"]
    return held


def pack_documents(
    docs: DataFrame, byte_vocabulary: str, end_id: int, window: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens (a power of two).

    Returns one row per piece of a document: ``id_col``, ``start`` (the
    document's tokens before the piece), ``length``, ``ids`` (4 bytes each,
    little-endian), ``doc_tokens`` (of the whole document), ``sequence_id`` and
    ``offset`` (the tokens before it in its sequence).

    Token ids are written once to the shared folder, and packed where they are
    read: no text or token is shuffled."""
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    encode_documents(docs, byte_vocabulary, end_id, id_col, text_col).write.parquet(folder)
    encoded = spark.read.parquet(folder)
    with open(byte_vocabulary, encoding="utf-8") as f:
        vocabulary = byte_encoding(f.read(), with_special=True).n_vocab
    weights = rarity(document_frequencies(encoded, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, tokens = [], [], 0
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), unpacked(batch.column(1))):
                keys.append(key)
                documents.append(ids)
                tokens += len(ids)
                if tokens >= SHARD_TOKENS:
                    packed, sequence = pack_shard(keys, documents, weights, window, sequence)
                    yield packed
                    keys, documents, tokens = [], [], 0
        if documents:
            yield pack_shard(keys, documents, weights, window, sequence)[0]

    return encoded.mapInArrow(run, PIECE_SCHEMA).withColumnRenamed("id", id_col)
