"""Mix sources to target weights by temperature.

A source's weight is its share of the tokens raised to an exponent and
normalised.  Exponent 1 keeps the natural mix; towards 0 small sources gain.
The exponent is found by bisection, from a target entropy of the weights or
from a limit on how often a source may be repeated.

The weights are then realised in blocks.  Each source's documents are dealt
into a fixed number of blocks.  Every pass over a source takes its blocks in a
fresh random order, and the last pass stops where the source's token budget is
spent.  Within its block's stretch of the order each document has a random place
of its own, so sources alternate document by document however large the blocks
are.  Only sums per source and block are ever gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenaria.llm.suffix_bpe import SuffixBpe
from plenaria.llm.words import WordTable, text_groups

_HALVINGS = 4  # bisection steps answered by one pass over the source totals
_PASSES = 5


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text (0 for null) as a last
    column ``name``.  Each distinct word is encoded once.  The vocabulary's tokens
    must not cross white space."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = SuffixBpe(shared.value).encode
        table = WordTable(lambda words: (len(ids) // 4 for ids in encode(words)), sum)
        for batch in batches:
            counts = [n for _, texts in text_groups(batch.column(at)) for n in table.encode(texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def _exponent(totals: DataFrame, target_entropy: float | None, max_repeats: float, budget: float | None) -> float:
    """The smallest exponent in [0, 1] whose weights keep within the limit.

    Both entropy and the number of repeats fall as the exponent grows.  Each
    pass evaluates the inner points of the next four halvings at once."""
    everything = totals.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(float(everything))
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        points = [low + (high - low) * i / 2**_HALVINGS for i in range(2**_HALVINGS + 1)]
        sums = []
        for i, a in enumerate(points):
            power = F.pow(share, F.lit(a))
            sums += [
                F.sum(power).alias(f"z{i}"),
                F.sum(power * a * F.log(share)).alias(f"l{i}"),
                F.max(power / share).alias(f"most{i}"),
                F.min(power / share).alias(f"least{i}"),
            ]
        got = totals.agg(*sums).first()

        def within(i: int) -> bool:
            z = got[f"z{i}"]
            if target_entropy is not None:
                return math.log(z) - got[f"l{i}"] / z <= target_entropy
            if budget is not None:
                return got[f"most{i}"] / z * budget / everything <= max_repeats
            return got[f"most{i}"] / got[f"least{i}"] <= max_repeats

        first = next((i for i in range(len(points)) if within(i)), len(points) - 1)
        if first == 0:
            return points[0]
        low, high = points[first - 1], points[first]
    return high


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
    target_entropy: float | None = None,
    max_repeats: float = 2.0,
    budget: float | None = None,
    blocks: int = 256,
    seed: int = 0,
) -> DataFrame:
    """``docs`` as they are to be read: one row per use of a document, with the
    columns ``mix_tokens``, ``mix_weight`` (its source's target share),
    ``mix_epoch`` (0 for its first use) and ``mix_slot`` (0 to 1: where in the
    training order it comes; any stretch of slots holds the target mix).

    ``target_entropy`` (in nats) is used if given, ``max_repeats`` otherwise.
    Without a ``budget`` in tokens the mix is as large as it takes to use every
    document at least once, so none is lost.  A smaller budget leaves blocks
    of the sources above their weight out; the last block taken may miss a
    source's budget by up to half its size.

    A document without tokens counts as one.  A null source is a source of its
    own, named like the empty string.  Repeated rows get the same slots.  Columns
    of ``docs`` with one of the added names make that name ambiguous in the result.
    An empty table gives an empty result."""
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    dealt = docs.select(
        F.struct("*").alias("row"),
        source.alias("source"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("place"),
        F.greatest(tokens, F.lit(1)).cast("long").alias("tokens"),
    ).withColumn("block", F.pmod("place", F.lit(blocks)))
    sums = dealt.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).checkpoint(eager=True)
    totals = sums.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint(eager=True)
    if totals.isEmpty():
        weights = totals.select("source", F.lit(0.0).alias("weight"), F.lit(0.0).alias("passes"))
    else:
        exponent = _exponent(totals, target_entropy, max_repeats, budget)
        raised = totals.withColumn("raised", F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
        whole, least = raised.agg(F.sum("raised"), F.min(F.col("raised") / F.col("tokens"))).first()
        # The source that is used least often is used once, unless a budget is set.
        size = budget if budget is not None else whole / least
        weights = raised.select(
            "source",
            (F.col("raised") / whole).alias("weight"),
            F.round(F.col("raised") / whole * size / F.col("tokens"), 9).alias("passes"),
        )
    # Per source at most ``blocks`` rows a pass.
    epochs = sums.join(weights, "source").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0))))
    )
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", "source", F.lit(seed)), "block")
    every = Window.partitionBy("source", "epoch")
    width = F.col("tokens") / F.sum("tokens").over(every)
    begin = F.col("epoch") + F.sum("tokens").over(order) / F.sum("tokens").over(every) - F.col("width")
    # The blocks in use fill the order from 0 to 1.
    length = F.max(F.col("begin") + F.col("width")).over(Window.partitionBy("source"))
    plan = (
        epochs.withColumn("width", width)
        .withColumn("begin", begin)
        .where(F.col("begin") + F.col("width") / 2 <= F.col("passes"))
        .select("source", "block", "epoch", "weight", (F.col("begin") / length).alias("begin"), (F.col("width") / length).alias("width"))
        .groupBy("source", "block")
        .agg(F.collect_list(F.struct("epoch", "weight", "begin", "width")).alias("uses"))
        .checkpoint(eager=True)
    )
    within = F.pmod(F.xxhash64("place", "epoch"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return dealt.join(plan, ["source", "block"]).select("row", "tokens", "place", F.inline("uses")).select(
        "row.*",
        F.col("tokens").alias("mix_tokens"),
        F.col("weight").alias("mix_weight"),
        F.col("epoch").alias("mix_epoch"),
        F.least(F.col("begin") + F.col("width") * within, F.lit(1.0)).alias("mix_slot"),
    )
