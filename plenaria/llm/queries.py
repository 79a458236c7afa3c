"""The corpus operators applied to whole tables, as jobs that return a DataFrame.

Each takes the session and the folder of the input tables.  Texts are
``documents``; vocabulary files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenaria.config import run_dir, shared_dir
from plenaria.llm.exact_dedup import exact_duplicates
from plenaria.llm.fingerprint import edit_resistance
from plenaria.llm.language_id import fit, identify_languages, training_sample
from plenaria.llm.mixing import mix_sources, with_token_counts
from plenaria.llm.packing import pack_documents
from plenaria.llm.records import read_records, store_index, token_starts, write_records
from plenaria.llm.secret_scan import find_secrets
from plenaria.llm.simhash import near_duplicates
from plenaria.llm.token_alignment import align_tokenizers, score_links, stored, vocabulary_size
from plenaria.llm.vector_clusters import cluster_vectors
from plenaria.llm.word_bpe import encode_and_decode
from plenaria.sources.tables import read_table

END_OF_TEXT = 2  # closes each document in a record file
END_OF_DOCUMENT = 1  # closes each document in a packed sequence
SAMPLE_PER_LANGUAGE = 80  # whole documents the language model is fitted on


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over 3-word shingles and its group of documents
    linked by 3 or fewer differing bits."""
    shared_dir(spark)
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=3)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents with small sources repeated up to
    twice: document, source, tokens, weight, epoch and slot of each use."""
    shared_dir(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    # Stored without the texts, so that these are encoded once.
    sized = with_token_counts(docs, vocabulary()).drop("text").checkpoint(eager=True)
    return mix_sources(sized, F.col("tokens"), max_repeats=2.0).drop("tokens")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts per plain pattern, a digest of the plain
    patterns' spans, and all spans as ``kind:start:end``."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("novel").alias("n_novel"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, that of a half-replaced copy, and how alike
    it is to that copy and to the next document."""
    return edit_resistance(read_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text, white
    space aside."""
    shared_dir(spark)
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to record files in ascending doc_id order
    and read them back: per document its first token's position in the whole,
    its number of tokens and their checksum."""
    folder = run_dir(spark, "token-records")
    docs = read_table(spark, tables_dir, "documents")
    index = store_index(write_records(docs, vocabulary(), folder, END_OF_TEXT), folder)
    records = read_records(token_starts(index), folder)
    return records.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_digests(encoded: DataFrame) -> list[Column]:
    """Number of tokens and digests of encoded and decoded texts."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    encoded = encode_and_decode(read_table(spark, tables_dir, "documents"), vocabulary())
    return encoded.select("doc_id", *token_digests(encoded))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language.  The model learns from two thirds of
    the labelled documents; ``held_out`` marks the other third."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    model = fit(training_sample(docs.where(fold != 1), "doc_id", "text", "lang", SAMPLE_PER_LANGUAGE))
    labelled = identify_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", (fold == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster and squared distance to its centroid, with the
    distances summed over the cluster and over all, and a digest of the centroid."""
    shared_dir(spark)
    clustered, clusters = cluster_vectors(read_table(spark, tables_dir, "embeddings"), k=16, rounds=3, dims=64, scale=64)
    clustered = clustered.checkpoint(eager=True)
    # One row per cluster.
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    figures = sums.join(clusters.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return clustered.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document: tokens, groups
    and links, how many links are their token's most frequent, and a digest of
    the groups."""
    pieces = vocabulary("piece_bpe_32k.model")
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return score_links(aligned, vocabulary_size(pieces)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences,
    with a checksum of its token ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = pack_documents(docs, vocabulary("byte_bpe_50k.json"), END_OF_DOCUMENT, window=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
