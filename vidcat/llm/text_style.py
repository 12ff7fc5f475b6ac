"""Measures of how a text is written, whatever its language or topic."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidcat.llm.workers import give_back_memory

STYLE_MEASURES = (
    "words", "distinct_words", "repeated_next", "distinct_pairs", "word_length", "capitals", "digits", "marks", "symbols",
    "exclamations", "bars", "symbol_words", "distinct_lines", "line_words", "non_ascii",
)
_LOWER, _UPPER, _DIGITS = (s.encode() for s in (ascii_lowercase, ascii_uppercase, digits))
_MARKS, _SYMBOLS = b".,;:?'\"()-", b"*&%$#@^~=+<>{}[]\\/_`"


# Texts whose words are held at once.
TEXTS_AT_ONCE = 1000


def split_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """The words between white space, for some texts at a time: texts, bounds, words, distinct words.

    The words of text i are `words[bounds[i]:bounds[i + 1]]`, as places in the distinct words.  A null text counts as empty.
    """
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        part = pc.fill_null(texts.slice(start, TEXTS_AT_ONCE), "")
        trimmed = pc.ascii_trim_whitespace(part)
        split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        sizes = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False)
        words = split.flatten().dictionary_encode()
        yield part, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), words.indices.to_numpy(), words.dictionary


def _distinct(values: np.ndarray) -> int:
    ordered = np.sort(values)
    return min(1, len(values)) + np.count_nonzero(ordered[1:] != ordered[:-1])


def _measure(data: bytes, words: np.ndarray, vocabulary: int) -> list[float]:
    """Measures of one text, whose words are numbers below `vocabulary`."""
    lines = data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))

    def share(characters: bytes) -> float:
        return (len(data) - len(data.translate(None, characters))) / size

    lower, upper, symbols = share(_LOWER), share(_UPPER), share(_SYMBOLS)
    return [
        np.log1p(len(words)),
        np.log1p(_distinct(words)) / np.log1p(n),
        np.count_nonzero(words[1:] == words[:-1]) / n,
        _distinct(words[:-1] * np.int64(vocabulary) + words[1:]) / n,
        min(30.0, size / n) / 10,
        upper / max(lower + upper, 1e-9),
        share(_DIGITS), share(_MARKS), symbols,
        min(1.0, 10 * share(b"!")), min(1.0, 10 * share(b"|")), min(1.0, 10 * symbols),
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        len(data.translate(None, bytes(range(128)))) / size,
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def style_measures(texts: pa.Array) -> pa.Array:
    """The values of STYLE_MEASURES for each whole text; a null text counts as empty."""
    measures = [
        _measure(data, words[start:end], len(distinct))
        for part, bounds, words, distinct in split_words(texts)
        for data, start, end in zip(part.cast(pa.binary()).to_numpy(zero_copy_only=False), bounds[:-1], bounds[1:], strict=True)
    ]
    give_back_memory()
    return pa.array(measures, pa.list_(pa.float64()))
