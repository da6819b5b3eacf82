"""Find stretches of text that repeat the same words over and over, and shorten them to one period.

Texts are compressed first, in the manner of Re-Pair: pairs of neighbouring words that occur often become
symbols, pairs of those become symbols again, until no pair repeats; what is left is paired up to one symbol
per text. All texts of a batch share the symbols, so a passage that many texts hold is examined once.

Every run lies across the middle of exactly one symbol that holds it whole. For each symbol, the runs across
its middle are found by comparing the words beside it with those one period away, and extended by comparing
hashes. They are then carried to every place where the symbol stands. A run that goes on beyond the symbol
there is dropped, as a larger symbol holds all of it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress as select

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from panelkit.llm.columns import with_column
from panelkit.llm.wordhash import Spans, Words, hash_words, spread

# A run has at least this many words and periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Pairs of symbol and period that are compared at a time.
COMPARED = 1 << 21


@dataclass
class Symbols:
    """Words and the symbols made of two others, all numbered; children come before their parents."""

    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    first: np.ndarray  # where the symbol first stands
    rounds: list[int]  # symbols rounds[i] .. rounds[i + 1] - 1 were made together
    roots: np.ndarray  # the symbol of each text that has words
    places: np.ndarray  # where that text starts


def _tops(rank: np.ndarray) -> np.ndarray:
    """Places whose rank is above that of their neighbours. Of a stretch of equal ranks every second one."""
    starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    value = np.concatenate([[0], rank[starts], [0]])
    top = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
    sizes = np.diff(np.append(starts, len(rank)))
    return np.flatnonzero(np.repeat(top, sizes) & ((np.arange(len(rank)) - np.repeat(starts, sizes)) % 2 == 0))


def compress(words: np.ndarray, bounds: np.ndarray) -> Symbols:
    """Compress numbered ``words``; text i is ``words[bounds[i]:bounds[i + 1]]``."""
    symbols, places = words, np.arange(len(words))
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    size = np.ones(int(words.max()) + 1, np.int64)
    made, rounds = [(np.zeros(len(size), np.int64),) * 3], [len(size)]
    rng = np.random.default_rng(0)
    # Whether a symbol and the next one may occur side by side elsewhere. A pair that does not never will.
    common = np.ones(len(words), dtype=bool)
    while (joined := owners[1:] == owners[:-1]).any():
        pairs = symbols[:-1] * len(size) + symbols[1:]
        rank = np.zeros(len(pairs), np.int64)
        open_pairs = np.flatnonzero(joined & common[:-1])
        if len(open_pairs):
            # Frequent pairs go first; those of about the same frequency in random order, which keeps the
            # number of rounds small.
            kinds, index, counts = np.unique(pairs[open_pairs], return_inverse=True, return_counts=True)
            order = np.where(counts > 1, np.frexp(counts)[1] * len(kinds) + rng.permutation(len(kinds)), 0)
            rank[open_pairs] = order[index]
            common[:-1] = rank > 0
        if not rank.any():
            place = np.arange(len(pairs)) - np.searchsorted(owners, owners[:-1])
            rank = joined & (place % 2 == 0)
        chosen = _tops(rank)
        kinds, first, index = np.unique(pairs[chosen], return_index=True, return_inverse=True)
        left, right = np.divmod(kinds, len(size))
        made.append((left, right, places[chosen[first]]))
        symbols = symbols.copy()
        symbols[chosen] = len(size) + index
        common[chosen] = common[chosen - 1] = True
        size = np.append(size, size[left] + size[right])
        rounds.append(len(size))
        keep = np.ones(len(symbols), dtype=bool)
        keep[chosen + 1] = False
        symbols, places, owners, common = symbols[keep], places[keep], owners[keep], common[keep]
    left, right, first = map(np.concatenate, zip(*made))
    return Symbols(left, right, size, first, rounds, symbols, places)


def _extent(spans: Spans, start: np.ndarray, period: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``start`` on (``step`` 1) or before it (-1) equal those one period later; up to ``most``."""
    low, high = np.zeros(len(start), np.int64), most.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        at = start if step > 0 else start - half
        same = spans.equal(at, at + period, half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def _across(words: np.ndarray, spans: Spans, start: np.ndarray, middle: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of ``period`` across the ``middle`` of ``words[start:end]``: which of the rows, from, to."""
    # A run of four periods has two of them on one side of the middle.
    after = (middle + 2 * period <= end) & (words[middle] == words[np.minimum(middle + period, end - 1)])
    before = (middle - 2 * period >= start) & (words[middle - 1] == words[np.maximum(middle - 1 - period, start)])
    found = []
    for rows, shift in ((np.flatnonzero(after), 0), (np.flatnonzero(before), -2)):
        at = middle[rows] + shift * period[rows]
        same = spans.equal(at, at + period[rows], period[rows])
        rows, at = rows[same], at[same]
        low = at - _extent(spans, at, period[rows], at - start[rows], -1)
        high = at + period[rows] + _extent(spans, at, period[rows], end[rows] - period[rows] - at, 1)
        enough = high - low >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period[rows])
        across = enough & (low < middle[rows]) & (high > middle[rows])
        found.append((rows[across], low[across], high[across]))
    return tuple(map(np.concatenate, zip(*found)))


def _symbol_runs(words: np.ndarray, spans: Spans, symbols: Symbols) -> tuple[np.ndarray, ...]:
    """Runs across the middle of each symbol: symbol, start, end (both where it first stands) and smallest period."""
    large = np.flatnonzero(symbols.size >= LEAST_WORDS)
    periods = symbols.size[large] // LEAST_PERIODS
    cuts = np.flatnonzero(np.diff(np.cumsum(periods) // COMPARED)) + 1
    found = [(np.empty(0, np.int64),) * 4]
    for part in np.split(np.arange(len(large)), cuts):
        owner = np.repeat(large[part], periods[part])
        period = spread(np.ones(len(part), np.int64), periods[part])
        start = symbols.first[owner]
        rows, low, high = _across(words, spans, start, start + symbols.size[symbols.left[owner]], start + symbols.size[owner], period)
        found.append((owner[rows], low, high, period[rows]))
    owner, low, high, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, high, low, owner))
    owner, low, high, period = owner[order], low[order], high[order], period[order]
    # Multiples of a run's period give the same stretch.
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
    return owner[new], low[new], high[new], period[new]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start and period. Places count through all texts."""
    if not len(words.hashes):
        return (np.empty(0, np.int64),) * 3
    numbers = np.unique(words.hashes, return_inverse=True)[1]
    spans = Spans(words.hashes)
    symbols = compress(numbers, words.bounds)
    owner, low, high, period = _symbol_runs(numbers, spans, symbols)

    holds = np.zeros(len(symbols.size), dtype=bool)
    holds[owner] = True
    for a, b in zip(symbols.rounds, symbols.rounds[1:]):
        holds[a:b] |= holds[symbols.left[a:b]] | holds[symbols.right[a:b]]
    found = []
    node, at = symbols.roots, symbols.places
    while len(node):
        node, at = node[holds[node]], at[holds[node]]
        first = np.searchsorted(owner, node)
        counts = np.searchsorted(owner, node, side="right") - first
        runs, shift = spread(first, counts), np.repeat(at - symbols.first[node], counts)
        found.append((low[runs] + shift, high[runs] + shift, period[runs]))
        left = symbols.left[node]
        node, at = np.concatenate([left, symbols.right[node]]), np.concatenate([at, at + symbols.size[left]])
        node, at = node[node >= symbols.rounds[0]], at[node >= symbols.rounds[0]]
    start, end, period = map(np.concatenate, zip(*found))

    text = np.searchsorted(words.bounds, start, side="right") - 1
    last = len(numbers) - 1
    goes_on = (start > words.bounds[text]) & (numbers[start - 1] == numbers[start - 1 + period])
    goes_on |= (end < words.bounds[text + 1]) & (numbers[np.minimum(end, last)] == numbers[end - period])
    start, end, period = start[~goes_on], end[~goes_on], period[~goes_on]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _shortened(texts: pa.Array) -> pa.Array:
    words = hash_words(texts)
    start, end, period = find_runs(words)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, end, -1)
    kept = np.cumsum(edges)[:-1] == 0
    bounds = words.bounds.tolist()
    out = []
    for text, a, b in zip(texts.to_pylist(), bounds, bounds[1:]):
        # Splitting bytes separates words at exactly the blanks that hashing uses.
        own = (text or "").encode().split()
        out.append(b" ".join(own if kept[a:b].all() else select(own, kept[a:b].tolist())).decode())
    cuts = np.searchsorted(start, words.bounds)
    text = np.searchsorted(words.bounds, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.bounds[text], end - start, period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(cuts.astype(np.int32), runs), pa.array(out, pa.string())], ["runs", "text"])


_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def shorten_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` and with ``text`` shortened: of every run only the first period stays.

    A run is a stretch of words that repeats with a smallest period, at least four times and over six words or
    more, and that neither neighbouring word continues. Its struct holds ``start`` (a word's number, from 0),
    ``length`` and ``period`` in words; runs are listed by start and period. Kept words are joined by one blank.
    Null and empty texts have no runs and become empty. Other columns stay, except an earlier ``runs``.
    """
    names = [c for c in docs.columns if c != "runs"]
    out = StructType([StructField("runs", ArrayType(_RUN)), StructField("text", StringType())])
    found = with_column(docs.drop("runs"), text, "runs", out, _shortened)
    columns = [found["runs.text"].alias(text) if c == text else found[f"`{c.replace('`', '``')}`"] for c in names]
    return found.select(*columns, "runs.runs")
