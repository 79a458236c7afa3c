"""BPE encoding and decoding of whole documents by last-token states.

The BPE encoding of a word is fixed by the last token of each of its prefixes:
the encoding of a prefix is the encoding of what stands before its last token,
followed by that token.  Words that begin alike share these states.  Distinct
words are therefore walked as a trie, depth first, and the states of a shared
prefix are computed once.

The vocabulary file is the JSON format of the ``tokenizers`` library with a BPE
model whose last symbol of each word carries a suffix.  Its normalizer and
pre-tokenizer are applied through the library; the merging is done here.

Rows: a null or empty text has no ids and decodes to the empty text.  Input
columns other than the two named are ignored.  Repeated rows give repeated
results, an empty table an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.words import PieceEncoder, WordTable, text_groups

NEVER = 1 << 60


class TrieBpe:
    """Encodes words by walking their trie; decodes ids through the vocabulary."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self._suffix = model["end_of_word_suffix"]
        self._vocab: dict[str, int] = model["vocab"]
        self._longest = max(map(len, self._vocab))
        self._rank: dict[tuple[int, int], int] = {}
        # Per merged token: the rank of its merge and its two parts.
        self._made: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b = self._vocab[left], self._vocab[right]
            self._rank[a, b] = rank
            self._made.setdefault(self._vocab[left + right], (rank, a, b))
        self._adjacent: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}
        words = PieceEncoder(tokenizer_json, self.encode_pieces)
        self.tokens = {i: t for t, i in (self._vocab | words.special).items()}
        self.table = WordTable(words.encode)

    def _merges_across(self, left: int, right: int, end: int) -> bool:
        """Whether BPE, given the symbols of two tokens side by side, merges
        across their border before rank ``end``.

        Merges happen in rank order, and a token's parts always have lower
        ranks.  So at the border stands, at each moment, one token of the
        left token's right-hand spine and one of the right token's left-hand
        spine, each from its own merge until its parent's.  Of equal merges
        the leftmost goes first."""
        x, x_gone = left, end
        while True:
            y, y_gone = right, end
            while True:
                rank = self._rank.get((x, y))
                if rank is not None and rank < x_gone and rank <= y_gone:
                    return True
                if y not in self._made:
                    break
                y_gone, y, _ = self._made[y]
            if x not in self._made:
                return False
            x_gone, _, x = self._made[x]

    def _stays_whole(self, token: int) -> bool:
        """Whether BPE turns the token's own symbols into this one token."""
        known = self._whole.get(token)
        if known is None:
            made = self._made.get(token)
            known = made is None or (
                self._stays_whole(made[1])
                and self._stays_whole(made[2])
                and not self._merges_across(made[1], made[2], made[0])
            )
            self._whole[token] = known
        return known

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether BPE can leave ``token`` right after ``before``; remembered."""
        if len(self._adjacent) > 1_000_000:
            self._adjacent.clear()
        follows = self._stays_whole(token) and not self._merges_across(before, token, NEVER)
        self._adjacent[before, token] = follows
        return follows

    def _last_token(self, symbols: str, end: str, states: list[tuple[int, int]]) -> tuple[int, int]:
        """The last token of ``symbols`` (plus the word-end suffix ``end``)
        and the length of what stands before it."""
        n = len(symbols)
        token_of = self._vocab.get
        may_follow = self._adjacent.get
        for start in range(n - 1, max(0, n - self._longest) - 1, -1):
            token = token_of(symbols[start:] + end)
            if token is None:
                continue
            if start:
                pair = (states[start][0], token)
                follows = may_follow(pair)
                if follows is None:
                    follows = self._may_follow(*pair)
                if follows:
                    return token, start
            elif self._stays_whole(token):
                return token, start
        raise ValueError(f"no token of the vocabulary ends {symbols!r}")

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Ids of each distinct piece, given in the vocabulary's symbols.

        In sorted order the pieces come as a depth-first walk of their trie
        meets them.  ``states`` is the path from the root: per prefix length,
        its last token and where that token starts."""
        found = {}
        states: list[tuple[int, int]] = [(-1, 0)]
        previous = ""
        for piece in sorted(pieces):
            shared = 0
            for a, b in zip(previous, piece):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for n in range(len(states), len(piece)):
                states.append(self._last_token(piece[:n], "", states))
            token, start = self._last_token(piece, self._suffix, states)
            ids = [token]
            while start:
                token, start = states[start]
                ids.append(token)
            found[piece] = tuple(reversed(ids))
            previous = piece
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The ids' tokens joined by spaces, as for a file without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def trie_bpe(tokenizer_json: str) -> TrieBpe:
    """One encoder per vocabulary and worker process; its tables outlive a task."""
    return TrieBpe(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True
) -> DataFrame:
    """Per row: ``id_col``, ``ids`` (array of int) and ``decoded`` (the text
    that the ids decode to; left out if ``decode`` is false).

    The driver reads the vocabulary file and sends it to the workers; its size
    does not depend on the data."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = trie_bpe(shared.value)
        for batch in batches:
            for start, texts in text_groups(batch.column(1)):
                ids = list(bpe.table.encode(texts))
                columns = [batch.column(0).slice(start, len(texts)), pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array(map(bpe.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][: len(columns)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decode
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
