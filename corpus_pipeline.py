"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables.  ``run`` applies them in turn and stores each
stage's result, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.config import run_dir, shared_dir
from plenaria.llm.exact_dedup import drop_exact_duplicates
from plenaria.llm.language_id import fit, identify_languages, training_sample
from plenaria.llm.mixing import mix_sources, with_token_counts
from plenaria.llm.queries import SAMPLE_PER_LANGUAGE, token_digests, vocabulary
from plenaria.llm.simhash import drop_near_duplicates
from plenaria.llm.word_bpe import encode_and_decode
from plenaria.sources.tables import read_table


USED = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """The columns that the stages use, and all others in one, so that no name
    clashes with what an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def unpacked(kept: DataFrame, columns: list[str]) -> DataFrame:
    return kept.select([F.col(c) if c in USED else F.col(f"others.`{c}`") for c in columns])


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a word in any language (score 0); ``lang`` becomes
    the predicted language."""
    model = fit(training_sample(docs, "doc_id", "text", "lang", SAMPLE_PER_LANGUAGE))
    labelled = identify_languages(packed(docs), model).where("lang_score > 0")
    return unpacked(labelled.withColumn("lang", F.col("lang_pred")), docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    shared_dir(spark)
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    shared_dir(spark)
    return unpacked(drop_near_duplicates(packed(docs), shingle=3, radius=3), docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, to reach the target
    weights; every document is used at least once."""
    folder = run_dir(spark, "corpus-token-counts")
    with_token_counts(packed(docs), vocabulary()).write.parquet(folder)
    return unpacked(mix_sources(spark.read.parquet(folder), F.col("tokens"), max_repeats=2.0), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, with digests of them and of their decoding."""
    encoded = encode_and_decode(docs, vocabulary())
    return encoded.select("doc_id", *token_digests(encoded), "ids")


STAGES = [
    ("language", language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mixture", mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
