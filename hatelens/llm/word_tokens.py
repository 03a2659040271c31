"""Token ids of whole texts, with the ids of recent words remembered."""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import ByteLevel

#: Words in each of the two generations that a Python worker remembers, and their greatest length (at most 100 MB each).
GENERATION, LONGEST_REMEMBERED = 250_000, 32

#: Latin letters, many of them in both cases.
LATIN = "a-z\u00df-\u00f6\u00f8-\u024f\u1e00-\u1eff"

#: Words of lower-case Latin letters and ASCII characters, and the pieces that the tokenizer cuts them into.
SIMPLE_WORD = re.compile(f"[!-~{LATIN}]+")
PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")


class RecentWords(dict):
    """Ids of recent words by word; ``encode`` gives those of any other.

    When a generation of words is full, the one before it is forgotten. Long words are not remembered.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= GENERATION:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class WordIds:
    """Encodes texts word by word, for a tokenizer that ignores case and white space.

    Such a tokenizer never joins ids across white space, so the ids of a text are those of its words
    one after the other; within a word it never joins ids across the borders of ``PIECE``.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = {token.content: number.to_bytes(4, "little") for number, token in
                        self.tokenizer.get_added_tokens_decoder().items()}
        self.marks = re.compile("(%s)" % "|".join(map(re.escape, self.special)))
        self.tokenizer.encode_special_tokens = True  # those within words are ordinary text
        self.tokenizer.normalizer = Lowercase()  # letters and their accents are composed before, in whole texts
        self.model = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.ids = RecentWords(self._encode_word)

    def encode(self, text: str) -> bytes:
        """The ids that the tokenizer gives for the whole text, as little-endian 32-bit integers."""
        if "<|" in text:  # only special tokens as they are written stand for themselves
            return b"".join(self.special[part] if i % 2 else self._encode_plain(part)
                            for i, part in enumerate(self.marks.split(text)))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        words = unicodedata.normalize("NFC", text).encode("utf-8", "replace").lower().decode().replace("\n", " ").split(" ")
        return b"".join(map(self.ids.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        small = word if word.isascii() else word.lower()
        if not SIMPLE_WORD.fullmatch(small):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = PIECE.findall(small)
        if len(pieces) > 1:
            return b"".join(map(self.ids.__getitem__, pieces))
        piece = small if small.isascii() else self.as_bytes.pre_tokenize_str(small)[0][0]
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(piece)])


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's remembered words, kept from task to task."""
    return WordIds(tokenizer_json)
