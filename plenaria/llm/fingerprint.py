"""Document fingerprints from improbable features.

A text is read as bytes in overlapping windows.  A window's rarity is its
information content in bits, the sum of how surprising each byte is after the
one before it, measured over all documents.  The windows that are rarer than
all others around them are the text's features.  They go, in order, into a
chain of Bloom filters of limited fill.  Two fingerprints are compared by the
bits their filters share beyond what chance would give.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plenaria.llm.words import text_groups

WINDOW = 24  # bytes in a feature
FILTER_BITS = 1024
FILTER_FEATURES = 64  # features in a filter before the next one begins
PROBES = 3  # bits set per feature

_PAIRS = 1 << 16


def byte_pair_information(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """For every pair of bytes, the information of the second after the first,
    in 1/64 bit, counted over all texts.  65536 entries at any size of corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_PAIRS, np.int64)
        for batch in batches:
            for _, texts in text_groups(batch.column(0)):
                data = np.frombuffer("\0".join(texts).encode("utf-8", "surrogatepass"), np.uint8)
                counts += np.bincount(data[:-1] * np.uint16(256) + data[1:], minlength=_PAIRS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": counts[seen]})

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "pair long, n long")
    counts = np.ones(_PAIRS)
    for pair, n in found.groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] += n
    counts = counts.reshape(256, 256)
    return np.round(-64 * np.log2(counts / counts.sum(axis=1, keepdims=True))).astype(np.int64).reshape(-1)


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """The largest of ``width`` values from each position on."""
    n = len(values)
    padded = np.full(-(-(n + width) // width) * width, -1, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    to_end = np.maximum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    from_start = np.maximum.accumulate(blocks, axis=1).reshape(-1)
    return np.maximum(to_end[:n], from_start[width - 1 : width - 1 + n])


def digest(texts: list[bytes], information: np.ndarray) -> list[bytes]:
    """The filter chain of each text; empty for an empty text.  A text shorter
    than a window is one feature."""
    data = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    features: list[list[bytes]] = [[t] if 0 < len(t) < WINDOW else [] for t in texts]
    if len(data) >= WINDOW:
        signs = np.frombuffer(data, np.uint8)
        total = np.zeros(len(signs), np.int64)
        np.cumsum(information[signs[:-1] * np.uint16(256) + signs[1:]], out=total[1:])
        rarity = total[WINDOW - 1 :] - total[: len(total) - WINDOW + 1]
        # Windows that run into the next text do not count.
        left = np.repeat(ends, sizes)[: len(rarity)] - np.arange(len(rarity))
        rarity[left < WINDOW] = -1
        # A text's last window starts a full window before the next text, so
        # within ``reach`` each window meets only those of its own text.
        reach = WINDOW // 2
        edge = np.full(reach + 1, -1)
        highest = _sliding_max(np.concatenate([edge[1:], rarity, edge]), reach)
        before, after = highest[: len(rarity)], highest[reach + 1 : reach + 1 + len(rarity)]
        peaks = np.flatnonzero((rarity > before) & (rarity >= after) & (rarity >= 0))
        for at, owner in zip(peaks.tolist(), np.searchsorted(ends, peaks, side="right").tolist()):
            features[owner].append(data[at : at + WINDOW])
    return [_filters(f) for f in features]


def _filters(features: list[bytes]) -> bytes:
    """Bloom filters over the features in order, each filled evenly."""
    if not features:
        return b""
    hashes = np.fromiter(map(xxh64_intdigest, features), np.uint64, len(features))
    n = -(-len(features) // FILTER_FEATURES)
    chain = np.zeros((n, FILTER_BITS), np.uint8)
    place = np.arange(len(features)) // FILTER_FEATURES
    for probe in range(PROBES):
        chain[place, (hashes >> np.uint64(16 * probe)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(chain, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """How alike two filter chains are, 0 to 1.

    Each filter is held against its best match in the other chain; what two
    filters share counts from chance (0) to all that the emptier one has (1).
    Two empty chains are alike, an empty and another one are not."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x = np.frombuffer(a, np.uint64).reshape(-1, FILTER_BITS // 64)
    y = np.frombuffer(b, np.uint64).reshape(-1, FILTER_BITS // 64)
    set_x = np.bitwise_count(x).sum(axis=1, dtype=np.int64)
    set_y = np.bitwise_count(y).sum(axis=1, dtype=np.int64)
    best_y = np.zeros(len(y))
    total = 0.0
    for filter_x, n in zip(x, set_x):
        shared = np.bitwise_count(filter_x & y).sum(axis=1, dtype=np.int64)
        chance = n * set_y / FILTER_BITS
        alike = np.clip((shared - chance) / np.maximum(np.minimum(n, set_y) - chance, 1e-9), 0, 1)
        total += float(alike.max()) * int(n)
        np.maximum(best_y, alike, out=best_y)
    return float((total / set_x.sum() + (best_y * set_y).sum() / set_y.sum()) / 2)


def text_of(fingerprint: bytes) -> str:
    return b64encode(fingerprint).decode()


def fingerprint_documents(
    docs: DataFrame, information: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id_col`` and ``fingerprint``, the filter chain in base64 (empty
    for a null or empty text).  Fingerprints are comparable if they were made
    with the same ``information``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, texts in text_groups(batch.column(1), 500_000):
                found += map(text_of, digest([t.encode("utf-8", "surrogatepass") for t in texts], information))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def half_replaced(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the next one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _in_descending_order(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` (id, text) dealt into ``parts`` runs of descending ids, each
    sorted and followed by the first rows of the next run (``guest``).  The
    last run is followed by the first one's."""
    key = F.coalesce(F.col("id"), F.lit(-(1 << 63)))  # null ids come last
    ids = docs.select(key.alias("id"))
    cuts = ids.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts if parts > 1 else []))
    part = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c > F.col("key")))
    # One row per run.
    heads = ids.withColumnRenamed("id", "key").groupBy(part.alias("part")).agg(F.max("key").alias("head")).orderBy("part").collect()
    guests = {h["head"]: heads[i - 1]["part"] for i, h in enumerate(heads)}
    visits = docs.sparkSession.createDataFrame(list(guests.items()), "head long, host int")
    dealt = docs.withColumn("key", key).join(F.broadcast(visits), F.col("key") == F.col("head"), "left")
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("host").alias("part"), F.lit(True).alias("guest"))
    both = F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, visit))
    return (
        dealt.select("id", "text", "key", F.inline(both))
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "guest", F.desc("key"), "text")
        .select("id", "text", "guest")
    )


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints withstand edits and tell documents apart.

    Every text is compared with a copy whose second half is replaced by the
    start of the next document, and with that document, in descending order of
    ids; after the last comes the first.  Per row: ``id_col``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.  A null text counts as empty, null ids come last, and
    rows of one id come in the order of their texts."""
    information = byte_pair_information(docs, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the one that follows it.
        last: tuple[int | None, str, bytes] | None = None
        done = False
        for batch in batches:
            for start, texts in text_groups(batch.column(1), 300_000):
                if done:
                    break
                ids = batch.column(0).slice(start, len(texts)).to_pylist()
                visiting = batch.column(2).slice(start, len(texts)).to_pylist()
                if True in visiting:
                    # One guest is enough; the others follow in their own run.
                    done = True
                    n = visiting.index(True) + 1
                    ids, texts = ids[:n], texts[:n]
                prints = digest([t.encode("utf-8", "surrogatepass") for t in texts], information)
                rows = ([last] if last else []) + list(zip(ids, texts, prints))
                last = rows[-1]
                edited = [half_replaced(a[1], b[1]) for a, b in zip(rows, rows[1:])]
                raw = [t.encode("utf-8", "surrogatepass") for t in edited]
                changed = digest(raw, information)
                rows, following = rows[:-1], rows[1:]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": pa.array([r[0] for r in rows], pa.int64()),
                        "n_chars": pa.array([len(r[1]) for r in rows], pa.int64()),
                        "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in raw], pa.string()),
                        "fingerprint": pa.array([text_of(r[2]) for r in rows], pa.string()),
                        "edited_fingerprint": pa.array(map(text_of, changed), pa.string()),
                        "near_edited": pa.array([likeness(r[2], c) for r, c in zip(rows, changed)], pa.float64()),
                        "near_next": pa.array([likeness(r[2], f[2]) for r, f in zip(rows, following)], pa.float64()),
                    }
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return _in_descending_order(rows, parts).mapInArrow(run, schema).withColumnRenamed("id", id_col)
