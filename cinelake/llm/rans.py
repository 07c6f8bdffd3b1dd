"""Range asymmetric numeral system: token ids to few bits, decoded from any checkpoint.

A frequency table is fixed before coding and shared by all blocks of one group of
tokens. A block deals its tokens over ``LANES`` independent coders whose output is
interleaved in one stream, so that a step of all lanes is a handful of array operations.
Every ``CHECKPOINT`` tokens a block notes the coders' states and its place in the
stream; a reader may begin at any of them. A checksum covers each block.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Frequencies of a table add up to this power of two. No group may have more tokens, so no frequency rounds to 0.
PRECISION = 22
GROUP_TOKENS = 1 << PRECISION
BLOCK_TOKENS, CHECKPOINT, LANES = 1 << 20, 1 << 18, 1 << 10
_LEAST = np.uint64(1 << 31)
_WORD, _SHIFT = np.uint64(32), np.uint64(PRECISION)


class DamagedBlockError(ValueError):
    """A block does not have the bytes that were written."""


class Table:
    """Frequencies of token ids, scaled to ``2 ** PRECISION``."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray) -> None:
        self.ids, self.frequencies = ids, frequencies
        self.width = np.zeros(int(ids[-1]) + 1, dtype=np.uint64)
        self.width[ids] = frequencies
        self.begin = np.zeros_like(self.width)
        self.begin[ids] = np.cumsum(frequencies) - frequencies

    @classmethod
    def of(cls, tokens: np.ndarray) -> Table:
        """The table of 1 to ``GROUP_TOKENS`` tokens."""
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        scaled = (counts[ids] << PRECISION) // len(tokens)
        scaled[scaled.argmax()] += (1 << PRECISION) - scaled.sum()
        return cls(ids, scaled.astype(np.uint64))

    def to_bytes(self) -> bytes:
        gaps = np.diff(self.ids, prepend=0)
        return zlib.compress(np.stack((gaps, self.frequencies)).astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Table:
        gaps, frequencies = np.frombuffer(zlib.decompress(data), dtype="<u4").reshape(2, -1).astype(np.uint64)
        return cls(np.cumsum(gaps).astype(np.int64), frequencies)

    def by_slot(self) -> np.ndarray:
        """The token id at each point of the scale; needed for decoding."""
        return np.repeat(self.ids.astype(np.uint32), self.frequencies.astype(np.int64))


def encode_block(tokens: np.ndarray, table: Table) -> bytes:
    """One block of at least one token; every token must be in the table."""
    width, begin = table.width[tokens], table.begin[tokens]
    state = np.full(LANES, _LEAST)
    written, states, marks = [], [], []
    for first in reversed(range(0, len(tokens), LANES)):
        w, b = width[first : first + LANES], begin[first : first + LANES]
        x = state[: len(w)]
        full = x >= w << np.uint64(63 - PRECISION)
        written.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // w
        state[: len(w)] = (whole << _SHIFT) + (x - whole * w) + b
        if first % CHECKPOINT == 0:
            states.append(state.astype("<u8"))
            marks.append(len(written))
    sizes = np.cumsum([0, *(len(words) for words in written)])
    offsets = sizes[-1] - sizes[marks]  # words that a decoder has read when it gets to the checkpoint
    head = np.array([len(tokens), len(marks), *offsets[::-1]], dtype="<u4")
    body = b"".join([head.tobytes(), *(s.tobytes() for s in reversed(states)), *(w.tobytes() for w in reversed(written))])
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(data: bytes, table: Table, slots: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """Tokens ``first`` to ``last`` (exclusive; default: all) of a block, read from the checkpoint before them."""
    if zlib.crc32(memoryview(data)[4:]) != int.from_bytes(data[:4], "little"):
        raise DamagedBlockError("a block of tokens fails its checksum")
    count, marks = (int(n) for n in np.frombuffer(data, "<u4", 2, 4))
    last = count if last is None else min(last, count)
    if first >= last:
        return np.empty(0, dtype=np.uint32)
    mark = first // CHECKPOINT
    at = int(np.frombuffer(data, "<u4", marks, 12)[mark])
    states = 12 + 4 * marks
    state = np.frombuffer(data, "<u8", LANES, states + 8 * LANES * mark).astype(np.uint64)
    words = np.frombuffer(data, "<u4", offset=states + 8 * LANES * marks)
    begin = mark * CHECKPOINT
    tokens = np.empty(last - begin, dtype=np.uint32)
    for done in range(0, len(tokens), LANES):
        x = state[: min(LANES, count - begin - done)]
        slot = x & np.uint64((1 << PRECISION) - 1)
        found = slots[slot]
        tokens[done : done + LANES] = found[: len(tokens) - done]
        x[:] = table.width[found] * (x >> _SHIFT) + slot - table.begin[found]
        low = np.flatnonzero(x < _LEAST)
        x[low] = (x[low] << _WORD) | words[at : at + len(low)]
        at += len(low)
    return tokens[first - begin :]
