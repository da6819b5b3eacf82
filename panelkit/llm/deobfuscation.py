"""Restore words that were disguised with look-alike signs, spacing or repeated letters.

A disguised word is read as the output of a noisy channel. Each of its characters allows a few letters, or
none, at a cost; together they form a lattice, and the Viterbi path through it under a letter model of the
corpus is the restored word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.wordhash import text_chunks

# Letters that a sign is used for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c",
}
# Costs in nats of reading a sign as a letter, skipping a sign, and skipping a repeated letter.
READ, SKIP, UNREPEAT = 0.3, 4.0, 1.0
# Cost of skipping an exclamation mark at the end of a word, where it is mostly punctuation.
EXCLAIM = 1.0

# Letter classes: 0 anything else, 1 to 26 the letters, 27 any part of a non-ASCII character.
CLASSES = 28
_CLASS = np.zeros(256, dtype=np.int32)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CLASS[128:] = 27
_SIGN = np.isin(np.arange(256), [ord(c) for c in LOOK_ALIKES if c != "("] + [ord("*")])

_SIGNS = r"0-9@$!|+*("
_DISGUISED = re.compile(
    rf"(?<!\S)[A-Za-z{_SIGNS}](?:[ ._*-][A-Za-z{_SIGNS}]){{3,}}(?![A-Za-z0-9])"
    # After a blank or quote, or behind brackets (behind the last of several, or each would be tried in turn).
    rf"|(?:(?<![^\s\"'])|(?<=\()(?!\())[^\s\"']*(?:[{_SIGNS}][A-Za-z]|([A-Za-z])\1\1)[^\s\"']*"
    # Signs only at the end: the last part of a compound, so that its other parts stay words.
    rf"|(?<![\w@$!|+*])[\w@$!|+*]*[A-Za-z][0-9@$!|+*]+(?!\w)"
)
_ENDING = re.compile(r"[0-9@$!|+*]+(?=\W*\Z)")


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each run of three letter classes occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, dtype=np.int64)
        for batch in text_chunks(batches, text):
            c = _CLASS[np.frombuffer("\n\n".join(["", *filter(None, batch.column(text).to_pylist()), ""]).encode(), np.uint8)]
            total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["run", "n"])

    out = np.zeros(CLASSES**3)
    for row in docs.select(text).mapInArrow(count, "run int, n long").groupBy("run").agg(F.sum("n").alias("n")).collect():
        out[row["run"]] = row["n"]
    return out.reshape(CLASSES, CLASSES, CLASSES)


class Restorer:
    """Restores disguised words under a letter model."""

    def __init__(self, counts: np.ndarray):
        pairs = (counts.sum(axis=0) + 0.1) / (counts.sum(axis=(0, 2)) + 0.1 * CLASSES)[:, None]
        runs = (counts + 5 * pairs) / (counts.sum(axis=2, keepdims=True) + 5)
        self._costs = (-np.log(runs)).astype(np.float32)

    def texts(self, texts: pa.Array) -> pa.Array:
        """The texts with disguised words restored; texts without any sign of disguise pass untouched."""
        texts = pc.fill_null(texts, "")
        out = texts.to_pylist()
        for i, text in enumerate(out):
            if text and _suspect(text):
                out[i] = _DISGUISED.sub(lambda m: self.word(m[0]), text)
        return pa.array(out, pa.string())

    def word(self, disguised: str) -> str:
        """The likeliest word behind a disguised one."""
        if getattr(self, "_cached", None) is None:
            costs = self._costs.tolist()
            self._cached = lru_cache(maxsize=100_000)(lambda word: _decode(word, costs))
        return self._cached(disguised)

    def __getstate__(self) -> dict:
        return {"_costs": self._costs}


def _suspect(text: str) -> bool:
    """Whether a sign stands beside a letter, a letter three times in a row, or single characters do."""
    b = np.frombuffer(text.encode(), np.uint8)
    c = _CLASS[b]
    if len(b) < 3:
        return False
    letter = (c > 0) & (c < 27)
    if (_SIGN[b[:-1]] & letter[1:]).any() or (letter[:-1] & _SIGN[b[1:]]).any() or (letter[2:] & (b[2:] == b[1:-1]) & (b[2:] == b[:-2])).any():
        return True
    gap = np.isin(b, (32, 42, 45, 46, 95))
    return len(b) > 6 and bool((gap[1:-5] & ~gap[2:-4] & gap[3:-3] & ~gap[4:-2] & gap[5:-1]).any())


def _skip_costs(word: str) -> list[float]:
    """Cost of skipping each character. Three or more of one sign at the end are a single piece of junk."""
    out = [SKIP] * len(word)
    ending = _ENDING.search(word)
    if ending:
        for run in re.finditer(r"(.)\1*", ending[0]):
            n = len(run[0])
            price = EXCLAIM / n if run[1] == "!" else SKIP / n if n > 2 else SKIP
            at = ending.start() + run.start()
            out[at : at + n] = [price] * n
    return out


def _decode(word: str, costs: list) -> str:
    """Viterbi path through the lattice of ``word``; a state is the last two letter classes."""
    word = word.lower()
    spaced = bool(re.fullmatch(r"\S(?:[ ._*-]\S){3,}", word))
    skips = _skip_costs(word)
    states: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for i, sign in enumerate(word):
        if spaced and i % 2:
            continue
        if sign.isalpha():
            options = [(sign, 0.0)]
            if word[max(0, i - 1) : i] == sign and sign * 3 in word:
                options.append(("", UNREPEAT))
        else:
            options = [*((letter, READ) for letter in LOOK_ALIKES.get(sign, "")), ("", skips[i])]
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, path) in states.items():
            for letter, price in options:
                c = (ord(letter) - 96 if "a" <= letter <= "z" else 27) if letter else None
                state = (a, b) if c is None else (b, c)
                total = cost + price + (0.0 if c is None else costs[a][b][c])
                if state not in after or total < after[state][0]:
                    after[state] = (total, path + letter)
        states = after
    return min((cost + costs[a][b][0], path) for (a, b), (cost, path) in states.items())[1]
