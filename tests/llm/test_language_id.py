"""The CRF: forward-backward against enumeration, accuracy on unseen texts."""

import itertools
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from plenaria.llm import queries
from plenaria.llm.language_id import _lanes, fit, identify_languages, training_sample


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(4)
    sizes, k = [1, 5, 2, 6, 1, 3], 3
    score = draw.random((sum(sizes), k)) * 5
    change, first = draw.dirichlet(np.ones(k), k), draw.dirichlet(np.ones(k))
    starts = np.zeros(sum(sizes), bool)
    starts[np.cumsum([0, *sizes[:-1]])] = True
    want = np.zeros_like(score)
    at = 0
    for n in sizes:
        for labels in itertools.product(range(k), repeat=n):
            p = first[labels[0]] * np.prod([change[a, b] for a, b in zip(labels, labels[1:])])
            p *= np.prod([score[at + i, j] for i, j in enumerate(labels)])
            for i, j in enumerate(labels):
                want[at + i, j] += p
        at += n
    want /= want.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(_lanes(score, starts, change, first), want, atol=1e-9)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(3)))


@pytest.fixture(scope="module")
def model(documents):
    sample = training_sample(documents.where("fold != 1"), "doc_id", "text", "lang", 40)
    assert len(sample) <= 4 * 40
    return fit(sample)


def test_unseen_documents_are_recognised(documents, model):
    unseen = identify_languages(documents.where("fold = 1"), model)
    right, total = unseen.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("lang")).first()
    assert right / total > 0.97


def test_words_of_a_switched_text_are_told_apart(documents, model):
    parts = {r.lang: r.text for r in documents.where("fold = 1 and n_chars between 800 and 1200").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    words = {lang: text.split()[:40] for lang, text in parts.items()}
    chance, sizes = model.word_probabilities([" ".join(w for lang in sorted(words) for w in words[lang])])
    assert sizes[0] == len(chance)
    found = [model.labels[i] for i in chance.argmax(axis=1)]
    assert sorted(set(found)) == sorted(words)
    assert sum(a != b for a, b in zip(found, found[1:])) < 12


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 +- 3! ½ ②"), (4, "the " * 30_000), (4, "the " * 30_000), (None, "nicht der")]
    docs = spark.createDataFrame([(*r, "x", 0.5) for r in rows], "doc_id long, text string, lang_pred string, score double")
    got = identify_languages(docs, model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score", "lang_score"]
    languages = [r.lang_pred for r in got.orderBy(F.col("doc_id").asc_nulls_last()).collect()]
    assert languages == ["und", "und", "und", "en", "en", "de"]
    assert all(0 <= r.lang_score <= 1 for r in got.collect())
    assert identify_languages(docs.limit(0), model).count() == 0


def test_without_examples_all_is_undetermined():
    assert fit([]).predict(["some text", "12"]) == (["und", "und"], [1.0, 0.0])


def test_the_training_sample_is_bounded_for_repeated_ids(spark):
    rows = [(1, f"text {i}", "en") for i in range(500)] + [(i, f"other {i}", "en") for i in range(2, 9)] + [(1, "ein Text", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = training_sample(docs, "doc_id", "text", "lang", 8)
    assert sorted(sample) == sorted([("text 0", "en"), ("ein Text", "de")] + [(f"other {i}", "en") for i in range(2, 9)])


def test_document_language_figures(spark, tmp_path):
    """A third of the documents is held out, whatever their language."""
    texts = {"en": "the house and the garden are", "de": "das haus und der garten sind", None: "½ ②"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["en", "de", None] * 40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_languages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    expected = {(i, crc32(str(i).encode()) % 3 == 1, lang or "und") for i, _, lang in rows}
    assert {tuple(r)[:3] for r in found.collect()} == expected
