"""Token ids of texts, one distinct word at a time.

Some tokenizers never let a token cross white space.  For those, the ids of a
text are the ids of its white-space separated words in order, so a word that
occurs a million times is encoded once.  ``WordTable`` keeps the words seen so
far with their ids.  It holds a bounded number of words, so a worker's memory does
not grow with the corpus.  When it is full it keeps the words of the texts at hand,
and the frequent ones are nearly always among them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from plenaria.llm.byte_bpe import byte_of_symbol

# str.split() also splits at these four control characters, which are not
# white space in Unicode's sense.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


# Words whose normalisation is beyond doubt hold nothing else: Latin letters and
# common punctuation, but no control signs, other scripts or combining marks.
_DOUBTFUL = re.compile(r"[^\n\x21-\x7E\xA1-\xAC\xAE-\u024F\u2010-\u2027\u2030-\u205E\u20AC]")
WORD_END = "\n"


def encode_plain_together(
    words: list[str], special: Iterable[str], encode_plain: Callable[[list[str]], Iterator], encode_other: Callable[[list[str]], Iterator]
) -> Iterator:
    """The ids of each word, in order, from ``encode_plain`` for plain words and
    ``encode_other`` for doubtful ones and those with a special token."""

    def is_plain(text: str) -> bool:
        return not (_DOUBTFUL.search(text) or any(s in text for s in special))

    if is_plain(WORD_END.join(words)):
        yield from encode_plain(words)
        return
    plain = [is_plain(w) for w in words]
    found = encode_plain([w for w, p in zip(words, plain) if p])
    others = encode_other([w for w, p in zip(words, plain) if not p])
    for p in plain:
        yield next(found if p else others)


def split_words(text: str) -> list[str]:
    """The maximal runs without Unicode white space."""
    if any(c in text for c in _SEPARATORS):
        return [w for w in _WHITE_SPACE.split(text) if w]
    return text.split()


def words_are_separate(tokenizer_json: str) -> bool:
    """Whether the tokenizer drops white space and never joins across it."""
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    first = steps[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    drops = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    unpadded = all(not s.get("add_prefix_space") for s in steps)
    # Every branch of the pattern must be free of white space.
    return bool(drops and unpadded and " " not in pattern and not re.search(r"(?<!\^)\\s", pattern))


def listed(words: Iterable[tuple[int, ...]]) -> list[int]:
    return list(chain.from_iterable(words))


class WordTable:
    """Ids per distinct word, filled on demand by ``encode_words``.

    ``join`` puts the words of a text together; it fits the form in which
    ``encode_words`` gives the ids: ``listed`` for tuples, ``b"".join`` for
    packed ids."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable], join: Callable = listed, limit: int = 400_000):
        self._encode_words = encode_words
        self._join = join
        self._limit = limit
        self._ids: dict = {}

    def encode(self, texts: list[str]) -> Iterator:
        """The ids of each text, in order."""
        split = [split_words(t) for t in texts]
        seen = set(chain.from_iterable(split))
        new = seen.difference(self._ids)
        if new and len(self._ids) + len(new) > self._limit:
            self._ids = {w: self._ids[w] for w in seen.difference(new)}
        if new:
            words = list(new)
            self._ids.update(zip(words, self._encode_words(words)))
        ids_of = self._ids.__getitem__
        for words in split:
            yield self._join(map(ids_of, words))


class PieceEncoder:
    """Encodes words of a tokenizer whose words are separate.

    The tokenizers library normalises a word and cuts it into pieces.
    ``encode_pieces`` turns distinct pieces, in the vocabulary's symbols, into
    ids; by default that is the library's own model."""

    def __init__(
        self, tokenizer_json: str, encode_pieces: Callable[[Iterable[str]], dict[str, tuple[int, ...]]] | None = None
    ):
        if not words_are_separate(tokenizer_json):
            raise ValueError("the tokenizer's words may cross white space")
        spec = json.loads(tokenizer_json)
        self._library = Tokenizer.from_str(tokenizer_json)
        self._model = self._library.model
        self._encode_pieces = encode_pieces or self._encode_with_library
        # For plain words the normalizer only lower-cases.
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._plain_pieces = regex.compile(f"{WORD_END}|{pieces}").findall
        self._symbol = {b: s for s, b in byte_of_symbol().items()}
        self._plain: dict[str, tuple[int, ...]] = {}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self._known: dict[str, tuple[int, ...]] = {}

    def _encode_with_library(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        tokenize = self._model.tokenize
        return {p: tuple([t.id for t in tokenize(p)]) for p in pieces}

    def _pieces(self, word: str) -> list[str]:
        text = self._library.normalizer.normalize_str(word)
        return [p for p, _ in self._library.pre_tokenizer.pre_tokenize_str(text) if p]

    def encode(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Ids of each word.  A special token stands for itself and cuts the
        word it is in."""
        return encode_plain_together(words, self.special, self._encode_plain, self._encode_other)

    def _encode_plain(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        pieces = self._plain_pieces(WORD_END.join([*words, ""]).lower())
        if len(self._plain) > 400_000:
            self._plain.clear()
        new = set(pieces).difference(self._plain, WORD_END)
        symbols = {p: p if p.isascii() else "".join(map(self._symbol.__getitem__, p.encode())) for p in new}
        ids = self._encode_pieces(symbols.values())
        self._plain.update((p, ids[s]) for p, s in symbols.items())
        ids_of, word = self._plain.__getitem__, ()
        for piece in pieces:
            if piece == WORD_END:
                yield word
                word = ()
            else:
                word += ids_of(piece)

    def _encode_other(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        find_special = self._special_pattern.search if self._special_pattern else lambda word: None
        cut = [self._special_pattern.split(w) if find_special(w) else self._pieces(w) for w in words]
        special = {i for i, w in enumerate(words) if find_special(w)}
        for i in special:
            cut[i] = [q for p in cut[i] if p for q in ([p] if p in self.special else self._pieces(p))]
        if len(self._known) > 400_000:
            self._known.clear()
        new = set(chain.from_iterable(cut)).difference(self._known, self.special if special else ())
        self._known.update(self._encode_pieces(new))
        ids_of = self._known.__getitem__
        for i, pieces in enumerate(cut):
            if i in special:
                yield tuple(chain.from_iterable((self.special[p],) if p in self.special else ids_of(p) for p in pieces))
            elif len(pieces) == 1:
                yield ids_of(pieces[0])
            else:
                yield tuple(chain.from_iterable(map(ids_of, pieces)))


def text_groups(column: pa.Array, max_chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts (null counts as empty) of about ``max_chars``
    characters, each with the row number it starts at; a longer text is a run
    of its own."""
    start, group, size = 0, [], 0
    for i in range(len(column)):
        text = column[i].as_py() or ""
        if group and size + len(text) > max_chars:
            yield start, group
            start, group, size = i, [], 0
        group.append(text)
        size += len(text)
    if group:
        yield start, group
