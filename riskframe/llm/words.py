"""Vectorised word splitting and hashing of text batches.

Executors get texts as Arrow string arrays. These helpers work on the array's
byte buffer with NumPy, so no Python object is made per word. Words are runs of
bytes outside ASCII white space (space, tab, newline, vertical tab, form feed,
carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# White space and all other ASCII characters that are neither letters nor digits.
BREAKS = SPACE.copy()
BREAKS[:128] |= [not chr(i).isalnum() for i in range(128)]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Odd 64-bit constants of a widely used integer mixer.
MIX_1, MIX_2, GOLDEN = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)
TAIL = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back and each text's start (one more entry
    than texts); a null text is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * GOLDEN
    out = mix(out ^ (eights[starts] & TAIL[np.minimum(left, 8)]))
    todo = np.flatnonzero(left > 8)
    at = starts[todo] + 8
    left = left[todo] - 8
    while len(todo):
        out[todo] = mix((out[todo] + GOLDEN) ^ (eights[at] & TAIL[np.minimum(left, 8)]))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


@dataclass
class Words:
    """Hashes of all words of a batch; ``first[i]:first[i + 1]`` are text i's."""
    hashes: np.ndarray
    first: np.ndarray


@dataclass
class Spans:
    """Where the words of a batch lie in its bytes; ``first`` as in :class:`Words`."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def word_spans(texts: pa.Array, separators: np.ndarray = SPACE) -> Spans:
    """Find every word of every text, A-Z counting as a-z. ``separators`` tells for each byte
    whether it stands between words."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Spans(data, none, none, np.zeros(len(texts) + 1, dtype=np.int64))
    data = LOWER[data]
    solid = ~separators[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Spans(data, starts, ends, np.searchsorted(starts, bounds))


def hash_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """Hash every word that :func:`word_spans` finds."""
    words = word_spans(texts, separators)
    return Words(hash_spans(words.data, words.starts, words.ends), words.first)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``max_bytes``
    (a single longer text stays whole)."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(bounds, bounds[at] + max_bytes, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of many ranges back to back: ``first[i] .. first[i] + length[i] - 1``."""
    ends = np.cumsum(length)
    if not len(ends) or not ends[-1]:
        return np.zeros(0, dtype=np.int64)
    return np.arange(ends[-1]) + np.repeat(first - (ends - length), length)
