"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Byte-level BPE never merges across the start of a white-space run, so a text can
be cut there and the pieces encoded on their own. Natural text repeats most of
its pieces: each worker encodes a piece once, remembers its ids in a cache of
fixed size and copies them from there with NumPy.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from riskframe.llm.words import SPACE, hash_spans, spread, text_bytes

SLOT_BITS = 21
STORE_LIMIT = 1 << 23
JOINED_PIECES = 16


class PieceEncoder:
    """Encodes batches of texts with one tokenizer file (byte-level BPE without a
    prefix space). Ids are unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        specials = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.byte_length = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.byte_length[i] = len(token.encode()) if token in specials else len(token)
        self._forget()

    def _forget(self) -> None:
        self.key = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.at = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.size = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.store, self.used = np.zeros(1 << 20, dtype=np.uint32), 0

    def _keep(self, ids: np.ndarray) -> int:
        """Add ids to the store and return where they begin."""
        while self.used + len(ids) > len(self.store):
            self.store = np.concatenate([self.store, np.zeros_like(self.store)])
        self.store[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin in the store, and how many there are.

        Pieces that could stand next to each other in a text (``joins``) are encoded
        many at a time as one string; the byte length of each token then says which
        piece it belongs to."""
        order = np.argsort(~joins, kind="stable")
        starts, ends, together = starts[order], ends[order], int(joins.sum())
        joined = data[spread(starts, ends - starts)].tobytes()
        cuts = np.concatenate([[0], np.cumsum(ends - starts)])
        groups = cuts[np.concatenate([np.arange(0, together, JOINED_PIECES), np.arange(together, len(cuts))])]
        texts = [joined[a:b].decode() for a, b in zip(groups[:-1], groups[1:])]
        ids = np.concatenate([np.array(e.ids, dtype=np.uint32)
                              for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        token_ends = np.concatenate([[0], np.cumsum(self.byte_length[ids])])
        first = np.searchsorted(token_ends, cuts)
        at, size = np.empty_like(order), np.empty_like(order)
        at[order], size[order] = first[:-1] + self._keep(ids), np.diff(first)
        return at, size

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each piece are stored, how many there are, and where each
        text's ids begin."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
        if self.used > STORE_LIMIT:
            self._forget()
        # Cut before white space that follows a plain ASCII character or a two-byte
        # letter; other bytes could end a wide blank, which belongs to the run.
        blank = SPACE[data]
        safe = ~blank & (data < 128)
        safe[1:] |= data[:-1] == 0xC3
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = blank[1:] & safe[:-1]
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = hash_spans(data, starts, ends)
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, size = self.at[slot].astype(np.int64), self.size[slot].astype(np.int64)
        missing = np.flatnonzero(self.key[slot] != hashes)
        if len(missing):
            new, where, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            pick = missing[where]
            new_at, new_size = self._encode(data, starts[pick], ends[pick],
                                            blank[starts[pick]] & safe[ends[pick] - 1])
            at[missing], size[missing] = new_at[back], new_size[back]
            self.key[slot[pick]], self.at[slot[pick]], self.size[slot[pick]] = new, new_at, new_size
        token_first = np.concatenate([[0], np.cumsum(size)])
        return at, size, token_first[np.searchsorted(starts, bounds)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids back to back, and where each text's ids begin (one more entry than
        texts). A null text has none."""
        at, size, first = self._pieces(texts)
        return self.store[spread(at, size)], first

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        return np.diff(self._pieces(texts)[2])


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer, kept between tasks with its cache."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(tokenizer_json)
    return _ENCODERS[key]
