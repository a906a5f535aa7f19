"""Texts of an Arrow column as numpy arrays: bytes, words and their hashes.

Everything here works on whole batches of texts at once. A batch is the
concatenation of its texts' UTF-8 bytes with one offset per text, as Arrow holds it,
and is handled in blocks of about two megabytes of whole texts, so memory follows the
block (or the longest single text), not the batch.

Words are maximal runs of characters other than space and the controls 9 to 13.
A word's hash is the sum of a random number per byte times a power of a base, modulo the prime
2^31 - 1 and for two bases, 62 bits in all. Prefix sums give it for all words at once. Modulo a
power of two that would be cheaper, but there are words that share a hash for every base.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 21
PRIME = (1 << 31) - 1
BASES = (1_342_177_283, 817_504_253)


def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` odd 64-bit numbers that depend only on ``seed``."""
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column, block_bytes: int = BLOCK_BYTES):
    """Yield ``(first, data, offsets)`` for runs of whole texts of an Arrow string column.

    ``data`` holds the bytes of the texts from row ``first`` on and ``offsets`` their
    limits in it. A NULL text counts as empty.
    """
    import pyarrow as pa
    import pyarrow.compute as pc
    if column.null_count:
        column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    n = len(column)
    if not n:
        return
    _, limits, values = column.buffers()
    limits = np.frombuffer(limits, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    values = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(limits, limits[first] + block_bytes, "right")) - 1)
        yield first, values[limits[first]:limits[last]], limits[first:last + 1] - limits[first]
        first = last


def _rest(x: np.ndarray) -> np.ndarray:
    """``x`` modulo ``PRIME``; numpy divides by a constant faster than it takes remainders."""
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


class Powers:
    """Powers of the hash bases and of their inverses, kept for texts of growing length."""

    def __init__(self):
        self.up = self.down = np.ones((2, 1), np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.up.shape[1] < n:
            n = max(n, 2 * self.up.shape[1])
            self.up = np.stack([self._of(base, n) for base in BASES])
            self.down = np.stack([self._of(pow(base, -1, PRIME), n) for base in BASES])
        return self.up, self.down

    @staticmethod
    def _of(base: int, n: int) -> np.ndarray:
        out = np.ones(n, np.uint64)
        done = 1
        while done < n:
            more = min(done, n - done)
            out[done:done + more] = _rest(out[:more] * np.uint64(pow(base, done, PRIME)))
            done += more
        return out


BYTE_CODES = random_words(1, 256) % np.uint64(PRIME)


def prefix_sums(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Running sums, one row per base, from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros((2, len(data) + 1), np.uint64)
    codes = BYTE_CODES[data]
    for row, up in zip(sums, powers.get(len(data) + 1)[0], strict=True):
        terms = codes * up[:len(data)]
        np.cumsum((terms & np.uint64(PRIME)) + (terms >> np.uint64(31)), dtype=np.uint64, out=row[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of the spans; equal bytes give equal hashes wherever they lie."""
    first, second = (_rest(_rest(row[ends] - row[starts]) * down[starts])
                     for row, down in zip(sums, powers.get(sums.shape[1])[1], strict=True))
    return mix((first << np.uint64(32)) | second)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; no word crosses from one text to the next."""
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cuts = offsets[(offsets > 0) & (offsets < n)]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[cuts] = False
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


KINDS = np.full(256, 1, np.uint8)  # letters, digits and all of other alphabets
KINDS[:128] = [0 if b <= 32 or b == 127 else 1 if chr(b).isalnum() else 2 for b in range(128)]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def token_spans(data: np.ndarray, offsets: np.ndarray):
    """Start, end, text number and kind of every run of letters (1) or of marks (2)."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, empty, empty
    kinds = KINDS[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    limits = np.flatnonzero(change)
    starts, ends = limits[:-1], limits[1:]
    there = kinds[starts] > 0
    starts, ends = starts[there], ends[there]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1, kinds[starts]


def spans_column(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """The bytes of spans that follow one another, as an Arrow column of binary values."""
    import pyarrow as pa
    step = np.zeros(len(data) + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    values = data[np.cumsum(step[:-1], dtype=np.int8).astype(bool)]
    limits = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=limits[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(limits), pa.py_buffer(values)])


def window_hashes(words: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by the run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(random_words(seed, size)):
        total += words[i:i + n] * factor
    return mix(total)


def per_text(owners: np.ndarray, n_texts: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count (or sum of whole-number ``weights``) per text number."""
    return np.bincount(owners, weights, n_texts).astype(np.int64)
