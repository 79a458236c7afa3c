"""SimHash near-duplicates: fingerprints, links within a bit distance, groups.

Distances are not computed pair by pair.  Fingerprints that agree on some of
their bits are laid out as bit planes: plane k holds bit k of every
fingerprint.  One exclusive-or then compares that bit for a whole block of
pairs, and a carry-save counter of three planes adds it to all their distances
at once.  A block is abandoned when every distance in it is over the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plenaria.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words is one shingle; one without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 15):
        part = hashes[start : start + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Per row: ``id`` and its ``fingerprint`` as a signed long.  Null counts as
    an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def band_masks(radius: int, chosen: int = 2) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree on at
    least one of them in full: of ``radius + chosen`` bands, the differing bits
    touch at most ``radius``, so at least ``chosen`` bands are equal."""
    edges = np.linspace(0, BITS, radius + chosen + 1).astype(int)
    bands = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(bands, chosen)]


def _within(planes: list[int], lag: int, pairs: int, radius: int) -> int:
    """The pairs (i, i + lag) at most ``radius`` bits apart, as a bit set.

    ``planes`` hold one bit of every fingerprint each; ``pairs`` marks each i
    whose pair is to be compared.  ``counter`` holds the distances' binary
    digits, one plane per digit; ``over`` collects the pairs past the limit."""
    counter = [0] * radius.bit_length()
    over = ~pairs
    for plane in planes:
        carry = (plane ^ (plane >> lag)) & ~over
        for k, digit in enumerate(counter):
            counter[k], carry = digit ^ carry, digit & carry
        over |= carry
        if radius & (radius + 1):
            # The limit is not the counter's largest value: compare the digits.
            more, same = 0, -1
            for k in reversed(range(len(counter))):
                digit = -1 if radius >> k & 1 else 0
                more |= same & counter[k] & ~digit
                same &= ~(counter[k] ^ digit)
            over |= more
        if over == -1:
            return 0
    return ~over & pairs


def _bits(positions: np.ndarray) -> int:
    """A bit set as an integer; position i of the array is bit i."""
    return int.from_bytes(np.packbits(positions, bitorder="little").tobytes(), "little")


def link_block(prints: np.ndarray, cells: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each cell, all fingerprints that chains of
    distances up to ``radius`` connect.  ``cells`` gives each fingerprint's
    cell.  Returns two arrays of fingerprints: each one and the root of its
    group; fingerprints that stay alone are left out."""
    _, cell, size = np.unique(cells, return_inverse=True, return_counts=True)
    # Large cells first: the pairs of a lag then stand in a prefix.
    order = np.lexsort((cell, -size[cell]))
    order = order[size[cell][order] > 1]
    prints, cell, size = prints[order], cell[order], size[cell][order]
    root = np.arange(len(prints))
    if not len(prints):
        return prints, prints
    rows = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = [_bits(rows[:, k]) for k in range(BITS)]
    for lag in range(1, int(size[0])):
        n = int(np.searchsorted(-size, -lag))  # cells of more than ``lag`` rows
        if n < len(prints) // 2:
            prefix = (1 << n) - 1
            planes = [p & prefix for p in planes]
        pairs = cell[: n - lag] == cell[lag:n]
        close = _within(planes, lag, _bits(pairs), radius)
        if not close:
            continue
        found = np.frombuffer(close.to_bytes((n + 7) // 8, "little"), np.uint8)
        left = np.flatnonzero(np.unpackbits(found, bitorder="little"))
        # Most links lie inside a group that is known already.
        while len(left := left[root[left] != root[left + lag]]):
            a, b = root[left], root[left + lag]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    linked = np.flatnonzero(np.bincount(root, minlength=len(root))[root] > 1)
    return prints[linked], prints[root[linked]]


def _link_cells(keyed: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between the fingerprints of each ``cell``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, cells, held = [], [], 0

        def link(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal prints, cells, held
            p, c = np.concatenate(prints), np.concatenate(cells)
            # The last cell may go on in the next batch.
            end = len(c) if last else int(np.searchsorted(c, c[-1]))
            a, b = link_block(p[:end].view(np.uint64), c[:end], radius)
            prints, cells, held = [p[end:]], [c[end:]], len(p) - end
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            cells.append(batch.column(0).to_numpy())
            prints.append(batch.column(1).to_numpy())
            held += batch.num_rows
            if held >= 1 << 17:
                yield from link(last=False)
        if held:
            yield from link(last=True)

    return keyed.mapInArrow(run, "a long, b long").where("a != b")


def linked_fingerprints(prints: DataFrame, radius: int = 3, cell_rows: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) between the distinct fingerprints of column
    ``fingerprint`` whose connected components are those of all pairs at most
    ``radius`` bits apart.

    Fingerprints meet in the cells of their equal bands.  A cell of more than
    ``cell_rows`` fingerprints is cut into parts, and every two parts meet in a
    cell of their own, so no task holds a large cell and no pair is left out."""
    masks = band_masks(radius)
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << BITS) if m >> 63 else m))) for i, m in enumerate(masks)]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("cell"))
    large = keyed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_rows)
    large = large.select("cell", F.ceil(F.col("n") / (cell_rows / 2)).cast("long").alias("parts")).checkpoint(eager=True)
    part = F.pmod(F.xxhash64("fingerprint", F.lit("part")), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda j: j != F.col("part"))
    met = F.transform(others, lambda j: F.xxhash64("cell", F.least(j, "part"), F.greatest(j, "part")))
    dealt = keyed.join(large, "cell", "left").withColumn("part", part).select(
        F.explode(F.when(F.col("parts").isNull(), F.array("cell")).otherwise(met)).alias("cell"), "fingerprint"
    )
    return _link_cells(dealt.repartition("cell").sortWithinPartitions("cell"), radius).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest id that links of at most
    ``radius`` differing bits reach, its own included.

    Texts without words (null, empty, white space) have fingerprint 0 and are
    linked like any other.  A row without an id takes part in the links; the
    smallest id is null only where no row of the group has one.  Repeated rows
    give repeated results, and other columns are ignored."""
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint(eager=True)
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint(eager=True)
    roots = connected_components(linked_fingerprints(prints, radius))
    grouped = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    components = grouped.join(smallest, "root").select("fingerprint", "component_id").checkpoint(eager=True)
    return rows.join(components, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without the rows whose group holds a smaller id; all columns
    stay.  Rows without an id stay, as do all rows that share a kept id."""
    groups = near_duplicates(docs, id_col, text_col, shingle, radius)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped_id")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_dropped_id"), "left_anti")
