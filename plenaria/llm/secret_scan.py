"""Find secrets in texts.

Three plain patterns catch assignments to a name like ``password`` or
``token``, cloud access keys and long hexadecimal strings.  They are joined by
a novelty test for strings that no pattern describes: a string that stands
near a sensitive word is compressed together with its surroundings, with a
dictionary of the corpus's frequent words as a primer.  Names, paths and prose
cost few extra bytes; a random string costs about its own length, and is
reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.words import text_groups

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
DIGIT = re.compile(r"\d")
# Words near which an unusual string may be a secret, and how near.
SENSITIVE = re.compile(r"password|passwd|passphrase|secret|token|api_?key|private|credential|bearer|authorization|akia", re.IGNORECASE | re.ASCII)
REACH = 64

_ASSIGNED_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_SENSITIVE_WORDS = _ASSIGNED_NAMES + (b"passphrase", b"private", b"credential", b"bearer", b"authorization", b"akia")
_IS_HEX = bytes(1 if chr(c) in "0123456789abcdef" else 0 for c in range(256))

KINDS = ("assign", "access", "hex", "novel")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the strings the plain patterns find."""
    raw = text.encode("utf-8", "surrogatepass")
    lower = raw.lower()
    found = []
    # A cheap look at the bytes spares most texts the slower patterns.
    if any(name in lower for name in _ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 12]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    if bytes([1]) * 16 in raw.translate(_IS_HEX):
        found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    return sorted(found)


def near_sensitive_words(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the strings of 12 or more signs of which any part lies
    near a sensitive word, in order."""
    lower = text.encode("utf-8", "surrogatepass").lower()
    if not any(word in lower for word in _SENSITIVE_WORDS):
        return
    # Words and strings are both in order, so one walk over each is enough.
    words = SENSITIVE.finditer(text)
    word = next(words, None)
    for string in CANDIDATE.finditer(text):
        while word and word.end() + REACH <= string.start():
            word = next(words, None)
        if word is None:
            return
        if string.end() > word.start() - REACH:
            yield string.span()


def surroundings(text: str, start: int, end: int, reach: int = 256) -> str:
    """The text around a string, with other copies of the string blanked out: a
    copy would make it cheap to compress, however random it is.  In
    ``name=value`` copies of the value count.  Parts of longer names stay."""
    size = end - start
    value = text[start:end].rstrip("=").rpartition("=")[2] or text[start:end]
    copy = re.compile(rf"(?<![A-Za-z0-9_-]){re.escape(value)}(?![A-Za-z0-9_-])")
    # Copies that the reach would cut are found whole.
    before, after = text[max(0, start - reach - size) : start], text[end : end + reach + size]
    if value in before:
        before = copy.sub(" " * len(value), before)
    if value in after:
        after = copy.sub(" " * len(value), after)
    return before[-reach:] + after[:reach]


class NoveltyTest:
    """Measures what a string adds to the compressed size of its surroundings."""

    def __init__(self, dictionary: bytes):
        primer = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if dictionary else None
        level = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=False, write_checksum=False, write_dict_id=False)
        if primer:
            primer.precompute_compress(compression_params=level)
        self._compress = zstandard.ZstdCompressor(dict_data=primer, compression_params=level).compress

    def extra_bytes(self, around: str, candidate: str) -> int:
        """Compressed size of both together less that of ``around`` alone."""
        before = around.encode("utf-8", "surrogatepass")
        return len(self._compress(before + b" " + candidate.encode())) - len(self._compress(before))

    def spans(self, text: str, known: list[tuple[int, int, int]], threshold: float) -> list[tuple[int, int, int]]:
        """Strings near a sensitive word, outside the ``known`` spans (sorted),
        that add at least ``threshold`` bytes per character."""
        found = []
        passed, known_until = 0, 0
        for start, end in near_sensitive_words(text):
            while passed < len(known) and known[passed][0] < end:
                known_until = max(known_until, known[passed][2])
                passed += 1
            if start < known_until:
                continue
            around = surroundings(text, start, end)
            if self.extra_bytes(around, text[start:end]) >= threshold * (end - start):
                found.append((start, 3, end))
        return found


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = 4096) -> bytes:
    """The ``size`` words and identifiers of four or more signs that occur most
    often in all texts, the most frequent last, where zstandard finds them with
    the shortest references.  Words with digits are left out, and so are, in each
    text, the strings that stand near a sensitive word there: a secret with many
    copies does not vouch for itself.  The sensitive words always belong."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in counts if 4 <= len(w) <= 64 and not DIGIT.search(w)]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([counts[w] for w in words], pa.int64())})

        for batch in batches:
            for _, texts in text_groups(batch.column(0)):
                for text in texts:
                    words = text.split()
                    if near := {text[start:end] for start, end in near_sensitive_words(text)}:
                        words = [w for w in words if len(w) < 12 or near.isdisjoint(CANDIDATE.findall(w))]
                    counts.update(words)
                if len(counts) > 300_000:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    # One row of at most ``size`` words, put together on an executor.
    words = top.agg(F.sort_array(F.collect_list(F.struct("n", "word")))["word"]).first()[0]
    return b" ".join([w.encode("utf-8", "surrogatepass") for w in words] + list(_SENSITIVE_WORDS))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7, dictionary_words: int = 4096
) -> DataFrame:
    """One row per input row: ``id_col`` and ``secrets``, an array of structs
    (start, kind, end) in the order of ``start`` and then of ``KINDS``.
    Positions are code points, ``end`` exclusive.  Kind ``novel`` marks what
    only the novelty test finds; such spans do not overlap the others.

    A null or empty text has no secrets.  Repeated rows give repeated results;
    other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, text_col, dictionary_words))
    span = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = NoveltyTest(shared.value)
        for batch in batches:
            found = []
            for _, texts in text_groups(batch.column(1)):
                for text in texts:
                    spans = pattern_spans(text)
                    spans = sorted(spans + novelty.spans(text, spans, threshold))
                    found.append([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, secrets array<struct<start:int,kind:string,end:int>>").withColumnRenamed(
        "id", id_col
    )
