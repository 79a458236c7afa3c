"""Language identification of code-switched text with a linear-chain CRF.

Every word gets a label.  A word's own evidence is its affixes, character
n-grams and entry in a lexicon learned from the training texts; learned
transition weights say how readily the language changes from one word to the
next.  The forward-backward algorithm gives each word's label probabilities;
a document's language is the one with the largest mean over its words.

The model is fitted on the driver, on a bounded sample of labelled documents.
Labelling runs in the tasks, over whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.llm.words import text_groups

UNDETERMINED = "und"
# Number signs such as fractions and circled digits are word signs, but no letters.
_NUMBER_SIGNS = "".join(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha())
_NOT_LETTERS = re.compile(rf"[\W\d_{_NUMBER_SIGNS}]+")
_BUCKETS = 1 << 17
_LONGEST = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads the bits


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of lower-case words, all words end to end, and how many
    each word has.

    Every word is framed by a border sign on either side, so its n-grams of
    one to four signs include its affixes.  The word as a whole is one more
    feature, its entry in the lexicon.  Slots without an n-gram hold
    ``_BUCKETS``, whose weight is always 0."""
    text = "".join([f"<{w}>" for w in words])
    sign = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(sign))  # signs from here to the word's end
    slots = np.full((len(sign), _LONGEST + 1), _BUCKETS, np.int64)
    gram = np.zeros(len(sign), np.uint64)
    for n in range(_LONGEST):
        gram = gram * _MIX
        gram[: len(sign) - n] += sign[n:] + np.uint64(n)
        fits = left > n
        slots[fits, n] = (gram[fits] * _MIX >> np.uint64(40)) % _BUCKETS
    whole = (crc32(w.encode("utf-8", "surrogatepass")) % _BUCKETS for w in words)
    slots[ends - sizes, _LONGEST] = np.fromiter(whole, np.int64, len(words))
    return slots.reshape(-1), sizes * (_LONGEST + 1)


def letters(token: str) -> str:
    """A white-space separated token in lower case without what is no letter."""
    return token.lower() if token.isalpha() else _NOT_LETTERS.sub("", token).lower()


def _lanes(score: np.ndarray, starts: np.ndarray, change: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label probabilities of every word, by forward-backward.

    ``score`` is exp(word score), one row per word of all sequences end to end;
    ``starts`` marks each sequence's first word.  The words are cut into equal
    lanes that advance side by side.  A first pass multiplies each lane's
    transfer matrices, which gives the exact state at each lane's borders."""
    total, k = score.shape
    length = max(1, int(np.sqrt(total)) // 4)
    n = -(-total // length)
    padded = np.ones((n * length, k))
    padded[:total] = score
    is_start = np.zeros(n * length, bool)
    is_start[:total] = starts
    is_start[total:] = True  # padding is a row of one-word sequences
    step = np.ascontiguousarray(padded.reshape(n, length, k).transpose(1, 0, 2))
    begin = np.ascontiguousarray(is_start.reshape(n, length).T)

    def advance(state: np.ndarray, t: int) -> np.ndarray:
        moved = state @ change
        at = begin[t]
        if at.any():
            moved[at] = state[at].sum(axis=-1, keepdims=True) * first
        return moved * (step[t][:, None, :] if state.ndim == 3 else step[t])

    product = np.broadcast_to(np.eye(k), (n, k, k)).copy()
    for t in range(length):
        product = advance(product, t)
        product /= product.sum(axis=(1, 2), keepdims=True)
    forward_in, backward_in = np.empty((n, k)), np.empty((n, k))
    state = np.full(k, 1 / k)
    for i in range(n):
        forward_in[i] = state
        state = state @ product[i]
        state /= state.sum()
    state = np.ones(k)
    for i in reversed(range(n)):
        backward_in[i] = state
        state = product[i] @ state
        state /= state.sum()

    forward = np.empty((length, n, k))
    state = forward_in
    for t in range(length):
        state = advance(state, t)
        state /= state.sum(axis=1, keepdims=True)
        forward[t] = state
    backward = backward_in
    for t in reversed(range(length)):
        here = forward[t] * backward
        forward[t] = here / here.sum(axis=1, keepdims=True)
        ahead = step[t] * backward
        backward = ahead @ change.T
        at = begin[t]
        backward[at] = 1.0
        backward /= backward.sum(axis=1, keepdims=True)
    return forward.transpose(1, 0, 2).reshape(-1, k)[:total]


@dataclass
class WordLabeller:
    """The fitted model: feature weights, transition and start weights."""

    labels: list[str]
    weights: np.ndarray
    change: np.ndarray
    first: np.ndarray
    # What is remembered of words met before: a row of scores per word, and
    # each token's row.
    _rows: dict[str, int] = field(default_factory=dict)
    _words: dict[str, int] = field(default_factory=dict)
    _scores: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self._scores = np.empty((0, len(self.labels)))

    def _rows_of(self, tokens: list[str]) -> list[int]:
        """Each token's row in the score table; -1 if it has no letter."""
        rows = list(map(self._rows.get, tokens))
        if None not in rows:
            return rows
        new = list({t for t, r in zip(tokens, rows) if r is None})
        words = list(map(letters, new))
        unseen = sorted({w for w in words if w} - self._words.keys())
        if unseen:
            features, sizes = _features(unseen)
            sums = np.add.reduceat(self.weights[features], np.cumsum(sizes) - sizes)
            used = len(self._words)
            if used + len(unseen) > len(self._scores):
                self._scores = np.concatenate([self._scores, np.empty((used + 2 * len(unseen), len(self.labels)))])
            self._scores[used : used + len(unseen)] = np.exp(np.clip(sums, -30, 30))
            self._words.update(zip(unseen, range(used, used + len(unseen))))
        self._rows.update((t, self._words[w] if w else -1) for t, w in zip(new, words))
        return list(map(self._rows.__getitem__, tokens))

    def forget(self, limit: int = 400_000) -> None:
        """Drop the remembered words once there are more than ``limit``."""
        if len(self._rows) > limit:
            self._rows.clear()
            self._words.clear()

    def word_probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of all words with a letter, texts end to end, and
        each text's number of such words."""
        tokens = [t.split() for t in texts]
        rows = np.array(self._rows_of(list(chain.from_iterable(tokens))), np.int64)
        text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, tokens), np.int64, len(texts)))
        text, rows = text[rows >= 0], rows[rows >= 0]
        sizes = np.bincount(text, minlength=len(texts))
        if not sizes.sum():
            return np.empty((0, len(self.labels))), sizes
        starts = np.zeros(int(sizes.sum()), bool)
        starts[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        return _lanes(self._scores[rows], starts, self.change, self.first), sizes

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and mean word probability of each text; ``und`` and 0.0 for
        a text without letters."""
        probabilities, sizes = self.word_probabilities(texts)
        languages, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        present = np.flatnonzero(sizes)
        if len(present):
            ends = np.cumsum(sizes[present])
            mean = np.add.reduceat(probabilities, ends - sizes[present]) / sizes[present][:, None]
            for i, best, m in zip(present, mean.argmax(axis=1), mean):
                languages[i], scores[i] = self.labels[best], float(min(1.0, m[best]))
        return languages, scores


def fit(examples: list[tuple[str, str]], steps: int = 20, span: int = 40, seed: int = 7) -> WordLabeller:
    """Fit the CRF on (text, language) pairs by gradient ascent on the
    likelihood of the labels.

    Spans of about ``span`` words of different texts are joined to sequences
    that change language, so that the transition weights learn switches.
    Without examples the only label is ``und``."""
    labels = sorted({lang for _, lang in examples}) or [UNDETERMINED]
    k = len(labels)
    model = WordLabeller(labels, np.zeros((_BUCKETS + 1, k)), np.full((k, k), 1 / k), np.full(k, 1 / k))
    number: dict[str, int] = {}
    spans = []
    for text, lang in sorted(examples):
        words = [number.setdefault(w, len(number)) for w in map(letters, text.split()) if w]
        spans += [(words[i : i + span], labels.index(lang)) for i in range(0, len(words), span)]
    if not spans:
        return model
    order = np.random.default_rng(seed).permutation(len(spans))
    word = np.concatenate([spans[i][0] for i in order]).astype(np.int64)
    gold = np.concatenate([np.full(len(spans[i][0]), spans[i][1]) for i in order])
    cut = np.cumsum([0] + [len(spans[i][0]) for i in order[:-1]])[::5]  # five spans a sequence
    starts = np.zeros(len(word), bool)
    starts[cut] = True

    features, sizes = _features(list(number))
    owner = np.repeat(np.arange(len(number)), sizes)[features < _BUCKETS]
    features = features[features < _BUCKETS]
    used, flat = np.unique(features, return_inverse=True)
    offsets = np.flatnonzero(np.diff(owner, prepend=-1))
    weights, seen = np.zeros((len(used), k)), np.full((len(used), k), 1e-6)

    one_hot = np.eye(k)[gold]
    wanted = np.stack([np.bincount(word, one_hot[:, j], len(number)) for j in range(k)], axis=1)
    inner = ~starts[1:]
    # Transition and start weights have a closed form given the labels.
    pairs = np.bincount(gold[:-1][inner] * k + gold[1:][inner], minlength=k * k).reshape(k, k) + 0.5
    model.change = pairs / pairs.sum(axis=1, keepdims=True)
    first = np.bincount(gold[starts], minlength=k) + 0.5
    model.first = first / first.sum()
    for _ in range(steps):
        score = np.exp(np.clip(np.add.reduceat(weights[flat], offsets), -30, 30))
        chance = _lanes(score[word], starts, model.change, model.first)
        off = wanted - np.stack([np.bincount(word, chance[:, j], len(number)) for j in range(k)], axis=1)
        gradient = np.stack([np.bincount(flat, off[owner, j], len(used)) for j in range(k)], axis=1) - 0.01 * weights
        seen += gradient**2
        weights += 0.5 * gradient / np.sqrt(seen)
    model.weights[used] = weights
    return model


def training_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str, per_language: int) -> list[tuple[str, str]]:
    """Whole texts and labels of up to ``per_language`` documents of each
    label, chosen by a hash of the id.  Of rows that repeat an id and label one
    text is taken, so what is gathered stays bounded."""
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).cast("string").alias("text")
    )
    by_draw = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    ranked = labelled.select("id", "label").distinct().withColumn("n", F.row_number().over(by_draw))
    chosen = ranked.where(F.col("n") <= per_language).select("id", "label")
    rows = labelled.join(F.broadcast(chosen), ["id", "label"]).groupBy("id", "label").agg(F.min("text").alias("text"))
    return [(r["text"], r["label"]) for r in sorted(rows.collect(), key=lambda r: (r["label"], r["id"]))]


def identify_languages(docs: DataFrame, model: WordLabeller, text_col: str = "text") -> DataFrame:
    """``docs`` with two more columns: ``lang_pred``, a label of the model or
    ``und`` where the text is null or has no letter, and ``lang_score``, the
    mean probability of that label over the words, 0 to 1.

    Only the text is read.  Repeated rows give repeated results and an empty
    table an empty one.  Columns of these two names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double>")
    def label(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = shared.value
        for column in columns:
            languages, scores = [], []
            for _, texts in text_groups(column):
                found, sure = labeller.predict(texts)
                languages += found
                scores += sure
                labeller.forget()
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"]
            )

    # Marked so that a filter on the result is not pushed below it, which
    # would label every text twice.
    labelled = docs.withColumn("_language", label.asNondeterministic()(F.col(text_col).cast("string")))
    return labelled.withColumns(
        {"lang_pred": F.col("_language.language"), "lang_score": F.col("_language.score")}
    ).drop("_language")
