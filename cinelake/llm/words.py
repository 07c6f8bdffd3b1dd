"""Hashes of the words of many texts at once, as numpy arrays.

Tasks that compare or classify texts need a number per word or phrase, not the
word itself. Hashing whole batches with array operations costs a few
nanoseconds per byte, where a Python loop over words costs hundreds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes hashed at once; bounds the temporary arrays, whatever the length of a text.
PIECE = 1 << 19
#: Texts are taken together until they hold so many bytes.
BATCH = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """The powers of ``base`` modulo 2^64, at least ``size`` of them."""
    found = _powers.get(str(base))
    if found is None or len(found) < size:
        steps = np.full(max(size, PIECE + 1024), base, dtype=np.uint64)
        steps[0] = 1
        found = _powers[str(base)] = np.cumprod(steps, dtype=np.uint64)
    return found


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def encode(text: str | None, lower: bool = False) -> bytes:
    """UTF-8 of a text (null: empty); ``lower`` folds A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.translate(_LOWER) if lower else data


def batches(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that are worth hashing together."""
    first = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > BATCH:
            yield first, k
            first, size = k, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts, in order.

    A word is a run of bytes other than space and the control characters 9 to
    13. Returns the 64-bit hashes, the byte offset of each word in the texts
    joined by line breaks, and for each text the position of its first word
    (with the total at the end).
    """
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    hashes, offsets, at = [], [], 0
    while at < len(buffer):
        end = min(at + PIECE, len(buffer))
        if end < len(buffer):
            end += int(space[end:].argmax())
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space[at:end], [True])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        size = end - at
        prefix = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[buffer[at:end]] * _power_table(_BASE, size)[:size], out=prefix[1:])
        back = _power_table(pow(_BASE, -1, 1 << 64), size + 1)
        hashes.append(mix((prefix[ends] - prefix[starts]) * back[starts]))
        offsets.append(starts + at)
        at = end
    words, where = np.concatenate(hashes), np.concatenate(offsets)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return words, where, np.searchsorted(where, bounds)


def combine(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each row of several hash columns; their order matters."""
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for k, column in enumerate(columns):
        total = mix(total * np.uint64(_BASE) + column + np.uint64(k + 1))
    return total
