"""Words and word shingles of whole Arrow batches as 64-bit hashes, computed with NumPy.

A word is a run of bytes other than the blank and the control characters 9 to 13,
with A-Z lowered. Nothing here loops over characters or words: each batch is a
byte buffer with row offsets, and every step is an array operation over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text handled at once, so that working arrays stay small whatever the batch holds.
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODE = _rng.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WORD_STEPS = _rng.integers(1, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0][:n], _powers[1][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the ``len + 1`` row offsets into them; null rows are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.zeros(0, np.uint8) if data is None else np.frombuffer(data, dtype=np.uint8)), offsets


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes; a longer row stands alone."""
    rows, first = len(offsets) - 1, 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _cuts(data: np.ndarray) -> list[int]:
    """Places between words, about ``BLOCK_BYTES`` apart."""
    cuts = [0]
    while len(data) - cuts[-1] > 2 * BLOCK_BYTES:
        at = cuts[-1] + BLOCK_BYTES
        while at < len(data) and not _SPACE[data[at:at + 4096]].any():
            at += 4096
        if at >= len(data):
            break
        cuts.append(at + int(_SPACE[data[at:at + 4096]].argmax()))
    return [*cuts, len(data)]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and row of every word; ``offsets`` start at 0 and words never cross rows.

    A very long text is read in parts that end between words, so the working arrays of only one part are held.
    """
    cuts = _cuts(data)
    if len(cuts) > 2:
        parts = [(a, word_hashes(data[a:b], np.clip(offsets, a, b) - a)) for a, b in zip(cuts, cuts[1:])]
        return (np.concatenate([hashes for _, (hashes, _, _) in parts]), np.concatenate([first + a for a, (_, first, _) in parts]),
                np.concatenate([row for _, (_, _, row) in parts]))
    if not len(data):
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), empty, empty
    inside = ~_SPACE[data]
    row_start = np.zeros(len(data) + 1, dtype=bool)
    row_start[offsets] = True
    before = np.empty(len(data), dtype=bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(len(data), dtype=bool)
    after[-1], after[:-1] = False, inside[1:]
    first = np.flatnonzero(inside & (~before | row_start[:-1]))
    end = np.flatnonzero(inside & (~after | row_start[1:])) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * down[first])
    return hashes, first, np.searchsorted(offsets, first, side="right") - 1


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Five-word shingle hashes of all rows in order, and the ``len + 1`` offsets of each row's shingles.

    A row with one to four words has one shingle, its whole word sequence; a row
    without words has none. Repeated shingles are still repeated here.
    """
    rows = len(offsets) - 1
    hashes, _, row = word_hashes(data, offsets)
    counts = np.bincount(row, minlength=rows)
    starts = np.concatenate(([0], np.cumsum(counts)))
    padded = np.concatenate((hashes, np.zeros(SHINGLE_WORDS, np.uint64)))
    total = np.zeros(len(hashes), np.uint64)
    for j, step in enumerate(_WORD_STEPS):
        total += padded[j:j + len(hashes)] * step
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    for r in short:
        words = hashes[starts[r]:starts[r + 1]]
        total[starts[r]] = (words * _WORD_STEPS[:len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
    place = np.arange(len(hashes)) - starts[row]
    keep = np.where(counts[row] < SHINGLE_WORDS, place == 0, place + SHINGLE_WORDS <= counts[row])
    sizes = np.where(counts < SHINGLE_WORDS, np.minimum(counts, 1), counts - SHINGLE_WORDS + 1)
    return mix(total[keep]), np.concatenate(([0], np.cumsum(sizes)))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's set of distinct shingle hashes, sorted, row by row."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets):
        own = offsets[first:last + 1]
        hashes, bounds = shingle_hashes(data[own[0]:own[-1]], own - own[0])
        for a, b in zip(bounds[:-1], bounds[1:]):
            found = np.sort(hashes[a:b])
            yield found if b - a < 2 else found[np.concatenate(([True], found[1:] != found[:-1]))]
