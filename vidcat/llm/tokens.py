"""Token ids of whole texts as raw little-endian bytes.

Both encoders cut a text at white space where the tokenizer always cuts as
well, and remember the ids of each chunk: a frequent word is encoded once per
worker.  Texts for which that would not be exact are encoded directly.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Memory bound: chunks remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED_CHUNKS = 400_000
# Parts of chunks that are Python strings at once while they are only counted.
PARTS_AT_ONCE = 20_000

# Split pattern of the byte-level vocabularies.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# How byte-level vocabularies spell bytes: printable Latin-1 characters stand for themselves, the others follow 255.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_UNPRINTABLE = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SPELLING = [chr(b if b in _PRINTABLE else 256 + _UNPRINTABLE.index(b)) for b in range(256)]

# Marks that may close a chunk.  After these letters and digits, which normalising keeps, they are tokens of their own.
MARKS = ".,!;:?*&%$#|"
BEFORE_MARKS = "[A-Za-z0-9ß-öø-ÿа-я]$"


def _spelled(chunk: bytes) -> str | None:
    """How the vocabulary spells a chunk that is one word as it is, so that only merges are left to do."""
    if chunk.isalpha() and chunk.islower():  # ASCII letters: spelled as they are
        return chunk.decode()
    text = chunk.decode()
    if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
        return "".join([BYTE_SPELLING[b] for b in chunk])
    return None


class WordEncoder(dict):
    """Ids of a word-level BPE that lower-cases and drops white space, four bytes each."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, chunk: bytes) -> bytes:
        word = chunk.rstrip(MARKS.encode())
        if word[-1:].isalnum() and len(word) < len(chunk):  # letters and digits never share a token with what follows
            ids = self[word] + self[chunk[len(word):]]
        else:
            ids = array("I", self._ids(chunk)).tobytes()
        self[chunk] = ids
        return ids

    def _ids(self, chunk: bytes) -> list[int]:
        if word := _spelled(chunk):
            return [token.id for token in self.merge(word)]
        return self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids

    def _size(self, chunk: bytes) -> int:
        word = _spelled(chunk)
        return len(self.merge(word) if word else self.tokenizer.encode(chunk.decode(), add_special_tokens=False))

    def _chunks(self, text: str) -> Iterator[bytes]:
        if len(self) > REMEMBERED_CHUNKS:
            self.clear()
        data = text.encode()
        if b"<|" not in data:  # special tokens are matched before lower-casing
            data = data.lower()
        return map(self.__getitem__, data.split())

    def encode(self, text: str) -> bytes:
        return b"".join(self._chunks(text))

    def count(self, text: str) -> int:
        """The number of ids in `encode(text)`."""
        return sum(map(len, self._chunks(text))) // 4

    def sizes(self, chunks: pa.Array) -> np.ndarray:
        """The number of ids of each of these chunks between white space; none of them is remembered."""
        chunks = pc.if_else(pc.match_substring(chunks, "<|"), chunks, pc.ascii_lower(chunks))
        words = pc.ascii_rtrim(chunks, MARKS)
        apart = pc.match_substring_regex(words, BEFORE_MARKS)
        marks = pc.if_else(apart, pc.replace_substring_regex(chunks, f"^.*[^{MARKS}]", ""), "")
        parts = pa.concat_arrays([pc.if_else(apart, words, chunks), marks]).dictionary_encode()
        del chunks, words, apart, marks
        sizes = [self._part_sizes(parts.dictionary.slice(at, PARTS_AT_ONCE)) for at in range(0, len(parts.dictionary), PARTS_AT_ONCE)]
        return np.concatenate([np.zeros(0, np.int64), *sizes])[parts.indices.to_numpy()].reshape(2, -1).sum(0)

    def _part_sizes(self, parts: pa.Array) -> np.ndarray:
        texts = parts.to_numpy(zero_copy_only=False)
        simple = pc.match_substring_regex(parts, "^[a-z]+$").to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(texts), np.int64)
        sizes[simple] = [*map(len, map(self.merge, texts[simple]))]
        sizes[~simple] = [self._size(t.encode()) for t in texts[~simple]]
        return sizes


@cache
def word_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


@cache
def byte_encoding(path: str):
    """The byte-level BPE whose merge ranks are in the file at `path`."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
