"""BPE whose words end in a suffix symbol, run by tiktoken.

Such a vocabulary writes the last byte of each piece as a symbol of its own, such as
``t</w>``.  Here a NUL sign closes each piece.  It joins the byte before it in a first
round of merges, which gives just those symbols, and the vocabulary's merges follow in
their order.

Words whose normalisation is beyond doubt take this way together: Latin letters and
common punctuation.  All others go through the tokenizers library one by one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from plenaria.llm.byte_bpe import byte_of_symbol
from plenaria.llm.words import WORD_END, encode_plain_together

CLOSING = "\0"


class SuffixBpe:
    """Encodes words, which hold no white space, to the ids that the tokenizers
    library gives them, 4 bytes each, little-endian."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, byte = spec["model"], byte_of_symbol()
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = [t["content"] for t in spec["added_tokens"]]
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(f"{WORD_END}|{pieces}").findall

        def spelled(token: str) -> bytes:
            closing = token.endswith(suffix)
            return bytes(byte[c] for c in token.removesuffix(suffix)) + b"\0" * closing

        single = [s for s in byte] + [s + suffix for s in byte]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ordered = sorted(single, key=lambda s: len(spelled(s))) + merged
        ranks: dict[bytes, int] = {}
        for token in ordered:
            ranks.setdefault(spelled(token), len(ranks))
        ids = {spelled(t): i for t, i in vocabulary.items() if t not in self._special}
        self._id_of_rank = np.array([ids[b] for b in ranks], "<u4")
        self._word_end = ranks[(WORD_END + CLOSING).encode()]
        self._encode = tiktoken.Encoding("suffix", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """All words at once: a sign of its own ends each."""
        pieces = self._pieces(WORD_END.join([*words, ""]).lower())
        ranks = self._encode(CLOSING.join([*pieces, ""]))
        ids = self._id_of_rank[ranks].tobytes()
        start = 0
        for end in (np.flatnonzero(ranks == self._word_end) * 4).tolist():
            yield ids[start:end]
            start = end + 4

    def _encode_other(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            yield np.array(self._library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, words: list[str]) -> Iterator[bytes]:
        return encode_plain_together(words, self._special, self._encode_plain, self._encode_other)
