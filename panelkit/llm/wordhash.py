"""Vectorised word and word-window hashing over Arrow string columns, for use inside tasks.

A word is a maximal run of characters other than blank and the control characters tab to carriage
return (``[^\\x20\\x09-\\x0D]+``), taken unchanged. The *folded* form used for near-copies lower-cases
the text first and also treats ASCII punctuation as a separator. Null texts have no words.

Hashes are 64 bits wide, depend only on the words and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is hashed in pieces of about this many bytes, which bounds the memory of a task.
CHUNK_BYTES = 1 << 20

_BLANKS = (0x20, *range(0x09, 0x0E))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers; each ``stream`` gives other ones."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)) * _ODD)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _byte_values(folded: bool) -> np.ndarray:
    """A random value per word byte, 0 for separators."""
    values = seeds(256, 1) | np.uint64(1)
    values[list(_BLANKS)] = 0
    if folded:
        values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return values


_VALUES = {folded: _byte_values(folded) for folded in (False, True)}


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Spans:
    """Compares stretches of a sequence of 64-bit hashes in constant time, by hash."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(_STEP, len(hashes))))
        self._back = _powers(_STEP_INVERSE, len(hashes) + 1)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` hashes from ``a`` on equal those from ``b`` on."""
        one, other = (((self._sums[x + length] - self._sums[x]) * self._back[x]) for x in (a, b))
        return one == other


class Words:
    """The words of a run of documents: ``hashes`` in order; document ``i`` owns
    ``hashes[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hashes = hashes
        self.bounds = bounds

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Document number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` consecutive words of one document, and its first word's
        index. Documents with fewer words have no window."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.hashes * _powers(_STEP, n), out=sums[1:])
        last = np.repeat(self.bounds[1:], self.counts) - size
        starts = np.flatnonzero(np.arange(n) <= last)
        span = sums[starts + size] - sums[starts]
        return mix(span * _powers(_STEP_INVERSE, n)[starts]), starts


def hash_words(texts: pa.Array, folded: bool = False, prefix: int | None = None) -> Words:
    """Hash every word of every text (null texts have none), or only its first ``prefix`` bytes."""
    if folded:
        texts = pc.utf8_lower(texts)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    values = _VALUES[folded][data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < size]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds)
    lengths = np.diff(np.append(starts, size))
    place = np.arange(starts[0], size) - np.repeat(starts, lengths)
    values = values[starts[0] :] * _powers(_ODD, int(lengths.max()))[place]
    if prefix is not None:
        values[place >= prefix] = 0
    return Words(mix(np.add.reduceat(values, starts - starts[0])), bounds)


def text_chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about CHUNK_BYTES of text; a longer text stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
