"""K-means over integer vectors, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve and cut into blocks, each with its
minimum and maximum per dimension, so a block covers a small box where the data
allow it.  From its box alone follows which centroids can be the nearest to any
vector of a block; only those are compared with its vectors, exactly.

Everything is computed in integers, so the result does not depend on how the
rows are spread over tasks.

Rows: a vector is left out if it is null, has another number of components than
``dims``, or a component that is null, not a number, infinite, or so large that
squared distances would not fit in 64 bits (2^26 after scaling).  Repeated rows
each count.  Other columns are ignored.  An empty table gives an empty result,
and fewer vectors than clusters give as many clusters as vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # vectors per box
CURVE_BITS = 63  # of a place on the curve, shared by the curve's dimensions
LARGEST = 1 << 26
FLOAT_EXACT = 1 << 22  # below it, products of vectors are exact in doubles

BLOCK_SCHEMA = "ids array<long>, vectors binary, low array<long>, high array<long>"


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``parts``, the floor of each component times ``scale``."""
    v = F.col(vector_col)
    scaled = F.transform(v, lambda x: x.cast("double") * scale)
    usable = (F.size(v) == dims) & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable, scaled).alias("scaled"))
    return rows.where("scaled IS NOT NULL").select("id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("parts"))


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose coordinates
    have ``bits`` bits.

    Goes from the coarsest bit to the finest; at each, the set bits of every
    axis flip or swap the finer bits of the first axis, which turns the cell the
    way the curve runs through it (Skilling 2004)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i in range(len(axes)):
            is_set = (axes[i] >> bit & 1).astype(bool)
            swapped = np.where(is_set, 0, (axes[0] ^ axes[i]) & finer)
            axes[0] = axes[0] ^ np.where(is_set, finer, swapped)
            axes[i] = axes[i] ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ turn) >> bit & 1)
    return place


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def curve_blocks(whole: DataFrame, dims: int, curve_dims: int = 7) -> DataFrame:
    """Blocks of vectors in the order of the curve, which runs through the
    ``curve_dims`` dimensions that vary most.

    Equal vectors lie at one place of the curve; a hash of the id spreads
    them over tasks when there are very many."""
    spread = (
        whole.select(F.posexplode("parts").alias("dim", "x")).groupBy("dim")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("spread"))
        .orderBy(F.desc("spread"), "dim").limit(curve_dims).collect()
    )
    chosen = [r["dim"] for r in spread]
    low, width = np.array([r["low"] for r in spread]), np.array([r["high"] - r["low"] + 1 for r in spread])
    bits = CURVE_BITS // max(1, len(chosen))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = matrix(batch.column(1), dims)[:, chosen].astype(float)
            cells = np.minimum((near - low) / width * (1 << bits), (1 << bits) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_places(cells, bits))], ["id", "parts", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, BLOCK):
                some = batch.slice(start, BLOCK)
                parts = matrix(some.column(1), dims).astype("<i4")
                rows.append({
                    "ids": some.column(0).to_pylist(), "vectors": parts.tobytes(),
                    "low": parts.min(0).tolist(), "high": parts.max(0).tolist(),
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()),
                ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64())),
            ]))

    parts = int(whole.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = whole.mapInArrow(place, "id long, parts array<int>, place long")
    order = ["place", F.xxhash64("id")]
    return placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "parts").mapInArrow(pack, BLOCK_SCHEMA)


def candidate_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of the box.

    A centroid is out if every point of the box is nearer to the one nearest
    the box's middle.  The difference of two squared distances is linear in the
    point, so its greatest value over the box lies at a corner and is exact."""
    middle = (low + high) / 2
    near = int(((centroids - middle) ** 2).sum(1).argmin())
    away = centroids - centroids[near]
    squares = (centroids**2).sum(1)
    most = squares[near] - squares + 2 * np.maximum(away * low, away * high).sum(1)
    return np.flatnonzero(most >= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each vector's nearest centroid (of equal ones the first) and
    the squared distance."""
    fits = max(abs(vectors).max(initial=0), abs(centroids).max(initial=0)) < FLOAT_EXACT
    kind = np.float64 if fits else np.int64
    products = (vectors.astype(kind) @ centroids.T.astype(kind)).astype(np.int64)
    distances = (vectors**2).sum(1)[:, None] - 2 * products + (centroids**2).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(vectors)), best]


def assigned_blocks(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, cluster numbers and distances, block by block."""
    dims = centroids.shape[1]
    for batch in batches:
        low, high = matrix(batch.column(2), dims), matrix(batch.column(3), dims)
        for i in range(batch.num_rows):
            vectors = np.frombuffer(batch.column(1)[i].as_py(), "<i4").reshape(-1, dims).astype(np.int64)
            candidates = candidate_centroids(low[i], high[i], centroids)
            best, distances = nearest(vectors, centroids[candidates])
            yield batch.column(0)[i].values, vectors, candidates[best], distances


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hash of seed and id."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = whole.orderBy(drawn.asc_nulls_last(), "parts").limit(k).collect()
    return np.array([r["parts"] for r in rows], np.int64)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean.  Tasks send one
    row per cluster, whatever the number of vectors."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, vectors, clusters, _ in assigned_blocks(batches, centroids):
            counts += np.bincount(clusters, minlength=k)
            np.add.at(totals, clusters, vectors)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "vectors": counts, "totals": totals.tolist()})

    def total(column: Column, i: int) -> Column:
        return F.sum(column[i]).alias(f"t{i}")

    partial = blocks.mapInArrow(sums, "cluster long, vectors long, totals array<long>").where("vectors > 0")
    rows = partial.groupBy("cluster").agg(F.sum("vectors").alias("n"), *(total(F.col("totals"), i) for i in range(dims)))
    after = centroids.copy()
    for r in rows.collect():
        after[r["cluster"]] = [r[f"t{i}"] // r["n"] for i in range(dims)]
    return after


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors of ``dims`` components, each turned into the floor of
    itself times ``scale``.

    Returns the clustered vectors (``id_col``, ``cluster``, ``distance``
    squared) and the clusters (``cluster``, ``centroid``).  Only centroids pass
    through the driver.  The blocks are stored once in the checkpoint folder."""
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_col, vector_col, dims, scale)
    centroids = first_centroids(whole, k, seed).reshape(-1, dims)
    schema = "cluster int, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], f"{id_col} long, cluster int, distance long"), spark.createDataFrame([], schema)
    blocks = curve_blocks(whole, dims).checkpoint(eager=True)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distances in assigned_blocks(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])

    clustered = blocks.mapInArrow(assign, "id long, cluster int, distance long").withColumnRenamed("id", id_col)
    return clustered, spark.createDataFrame(list(enumerate(centroids.tolist())), schema)
