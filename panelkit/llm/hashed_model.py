"""A factorisation machine over hashed sparse features, trained on a bounded sample.

Score: bias + linear weights + pairwise interactions through ``rank`` latent factors. The interactions of
n features take time linear in n, as half the difference between the squared sum and the sum of squares.
With rank 0 it is a logistic regression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelkit.llm.wordhash import text_chunks

# Features are hashed to this many bits before the best are chosen.
BITS = 20
# Standard deviations from the average label that a chosen feature must show; less is chance.
SURPRISE = 3.0


@dataclass
class Features:
    """Sparse rows: row ``i`` has ``columns[bounds[i]:bounds[i + 1]]`` with those ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self, low: int, high: int) -> Features:
        a, b = self.bounds[low], self.bounds[high]
        return Features(self.columns[a:b], self.values[a:b], self.bounds[low : high + 1] - a)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per row, 0 for empty rows."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class FactorisationMachine:
    """Binary classifier; ``score`` gives the probability of label 1."""

    def __init__(self, columns: int, rank: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.bias = 0.0
        self.linear = np.zeros(columns, dtype=np.float32)
        self.factors = (rng.standard_normal((columns, rank)) * 0.01).astype(np.float32)

    def _raw(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        out = self.bias + _sums(self.linear[x.columns] * x.values, x.bounds)
        parts = self.factors[x.columns] * x.values[:, None]
        sums = _sums(parts, x.bounds)
        return out + 0.5 * ((sums**2).sum(axis=1) - _sums((parts**2).sum(axis=1), x.bounds)), sums

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(x)[0], -30, 30)))

    def fit(self, x: Features, labels: np.ndarray, passes: int = 12, rate: float = 0.1, decay: float = 1e-4, batch: int = 128) -> FactorisationMachine:
        """Adaptive-gradient descent on the log loss, in the order given."""
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        self.bias = float(np.log(share / (1 - share)))
        size, rank = self.factors.shape
        seen = np.full((rank + 1, size), 1e-6)
        for _ in range(passes):
            for low in range(0, len(labels), batch):
                high = min(low + batch, len(labels))
                part = x.rows(low, high)
                raw, sums = self._raw(part)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[low:high]) / (high - low)
                self.bias -= rate * float(error.sum())
                counts = np.diff(part.bounds)
                pull = np.repeat(error, counts) * part.values
                touched = np.unique(part.columns)
                for f in range(rank + 1):
                    if f:
                        own = self.factors[:, f - 1]
                        step = pull * (np.repeat(sums[:, f - 1], counts) - own[part.columns] * part.values)
                    else:
                        own, step = self.linear, pull
                    slope = np.bincount(part.columns, weights=step, minlength=size)[touched] + decay * own[touched]
                    seen[f, touched] += slope**2
                    own[touched] -= rate * slope / np.sqrt(seen[f, touched])
        return self


# For the texts of an Arrow column: hashes of features and the row each belongs to, in row order or not.
Extractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass
class TextClassifier:
    """Scores texts by the features that tell the labels apart best."""

    extract: Extractor
    chosen: np.ndarray
    machine: FactorisationMachine

    def features(self, texts: pa.Array) -> Features:
        """Occurrences of the chosen features, damped so that repeats add little."""
        hashes, owners = self.extract(texts)
        columns = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
        known = self._places()[columns]
        keep = known >= 0
        packed = np.sort(owners[keep] * len(self.chosen) + known[keep])
        first = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])) if len(packed) else np.empty(0, np.int64)
        counts = np.diff(np.append(first, len(packed)))
        rows, columns = np.divmod(packed[first], max(1, len(self.chosen)))
        return Features(columns, np.sqrt(np.minimum(counts, 3)), np.searchsorted(rows, np.arange(len(texts) + 1)))

    def _places(self) -> np.ndarray:
        if getattr(self, "_table", None) is None:
            self._table = np.full(1 << BITS, -1, dtype=np.int32)
            self._table[self.chosen] = np.arange(len(self.chosen))
        return self._table

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_table"}

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.machine.score(self.features(texts))


def fit_classifier(texts: list[str | None], labels: np.ndarray, extract: Extractor, keep: int, rank: int) -> TextClassifier:
    """Choose the ``keep`` features whose documents' labels depart most from the average, then fit a
    factorisation machine of ``rank`` on them. Without texts every score is one half."""
    parts = [pa.array(texts[i : i + 256], pa.string()) for i in range(0, len(texts), 256)]
    present, positive = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for i, part in enumerate(parts):
        hashes, owners = extract(part)
        packed = np.unique((owners.astype(np.uint64) << np.uint64(BITS)) | (hashes >> np.uint64(64 - BITS)))
        columns = (packed & np.uint64((1 << BITS) - 1)).astype(np.int64)
        present += np.bincount(columns, minlength=1 << BITS)
        positive += np.bincount(columns, weights=labels[i * 256 + (packed >> np.uint64(BITS)).astype(np.int64)], minlength=1 << BITS)
    share = labels.mean() if len(labels) else 0.5
    surprise = np.abs(positive - share * present) / np.sqrt(share * (1 - share) * present + 0.5)
    chosen = np.argsort(-surprise, kind="stable")[:keep]
    chosen = np.sort(chosen[surprise[chosen] > SURPRISE])
    model = TextClassifier(extract, chosen, FactorisationMachine(max(1, len(chosen)), rank))
    if len(labels):
        rows = [model.features(part) for part in parts]
        offsets = np.cumsum([0, *(len(r.columns) for r in rows)])
        bounds = np.concatenate([[0], *(r.bounds[1:] + o for r, o in zip(rows, offsets))])
        model.machine.fit(Features(np.concatenate([r.columns for r in rows]), np.concatenate([r.values for r in rows]), bounds), labels)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, rows: int) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels of about ``rows`` labelled documents, chosen and ordered by a hash of the key.
    Rows with a null key or label are left out."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    order = F.pmod(F.xxhash64("key"), F.lit(1 << 30))
    # The sample's size is fixed by ``rows``, so it may be broadcast at any size of the tables.
    picked = F.broadcast(known.withColumn("order", order).where(F.col("order") < int(share * (1 << 30))))
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(picked, "key").select("order", "key", "text", "label").collect()
    found.sort(key=lambda r: (r["order"], r["key"], r["text"] or "", r["label"]))
    return [r["text"] for r in found], np.array([r["label"] for r in found], dtype=np.float64)


def score_column(model: TextClassifier, prepare: Callable[[pa.Array], pa.Array] | None = None) -> Callable:
    """A Spark function from a text column to the model's score."""

    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in text_chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            own = batch.column("text")
            parts.append(model.score(prepare(own) if prepare else own))
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return F.arrow_udf(score, DoubleType())
