"""Runs of repeated words against a search of every period."""

import random

import numpy as np
import pyarrow as pa

from panelkit.llm.periodic_runs import find_runs, shorten_runs
from panelkit.llm.wordhash import hash_words


def _plain_runs(words):
    """(start, length, period) of every run, by trying all periods in turn."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _shortened(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _random_words(rng):
    """Repeats of short units, cut off anywhere, between loose words."""
    words = []
    while len(words) < rng.randint(0, 150):
        unit = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(1, 9))
        words += (unit * 99)[: rng.randint(1, 9) * len(unit) + rng.randint(0, 3)] if rng.random() < 0.6 else unit
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(3)
    for _ in range(40):
        docs = [_random_words(rng) for _ in range(30)]
        docs += [*docs[:4], [], ["a"] * rng.randint(0, 50)]
        hashed = hash_words(pa.array([" ".join(d) for d in docs], pa.string()))
        start, end, period = find_runs(hashed)
        text = np.searchsorted(hashed.bounds, start, side="right") - 1
        found = [[] for _ in docs]
        for i, a, b, p in zip(text.tolist(), (start - hashed.bounds[text]).tolist(), (end - start).tolist(), period.tolist()):
            found[i].append((a, b, p))
        assert found == [_plain_runs(d) for d in docs]


def test_shortened_texts(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "the the the the the", "x " * 6, "so\tit\ngoes  so it goes so it goes so it goes so", "é é É é é é é é é", "a " * 100_000]
    texts += [" ".join(_random_words(rng)) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)], "id int, text string, runs string, `a.b` int")
    out = shorten_runs(docs)
    assert out.columns == ["id", "text", "a.b", "runs"]
    rows = {r.id: r for r in out.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = _plain_runs(words) if len(words) < 1000 else [(0, 100_000, 1)]
        assert [tuple(r) for r in rows[i].runs] == want
        assert rows[i].text == _shortened(words, want)


def test_no_documents(spark):
    assert shorten_runs(spark.createDataFrame([], "text string")).collect() == []
