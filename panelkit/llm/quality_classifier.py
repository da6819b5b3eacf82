"""Quality of whole texts by a factorisation machine.

Features are hashed words, statistics of the text's structure and its length; a statistic sets one feature
for each threshold that it reaches. Pairwise interactions through low-rank factors let a statistic mean
something else in other company, such as many capitals in a short text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.hashed_model import fit_classifier, labelled_sample, score_column
from panelkit.llm.wordhash import Words, hash_words, mix, seeds

_BYTES = np.arange(256)
# Kinds of bytes whose share of the text is a feature.
_KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "symbols": np.isin(_BYTES, [ord(c) for c in "#*$%&|<>{}[]=_~^\\"]),
    "exclamations": np.isin(_BYTES, [ord(c) for c in "!?"]),
    "stops": np.isin(_BYTES, [ord(c) for c in ".,;:"]),
    "breaks": _BYTES == 10,
}
_STATISTICS = seeds(len(_KINDS) + 4, 31)
_THRESHOLDS = (1, 2, 3, 5, 8, 12, 18, 27, 40)


def _repeated(words: Words, size: int) -> np.ndarray:
    """Share of each document's ``size``-word windows that repeat an earlier one."""
    hashes, starts = words.windows(size)
    owners = np.searchsorted(words.bounds, starts, side="right") - 1
    docs = len(words.counts)
    total = np.bincount(owners, minlength=docs)
    distinct = np.unique(mix(hashes ^ (owners.astype(np.uint64) << np.uint64(32))), return_index=True)[1]
    return 1 - np.bincount(owners[distinct], minlength=docs) / np.maximum(total, 1) * (total > 0) - (total == 0)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, and the thresholds that structure and length reach, of every text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    sizes, offsets = np.diff(offsets), offsets - offsets[0]
    words = hash_words(texts, folded=True)
    counts = np.maximum(words.counts, 1)

    levels = [np.log2(1 + words.counts).astype(np.int64), np.minimum(sizes // counts, 20)]
    for kind in _KINDS.values():
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        levels.append(np.minimum(8 * (sums[offsets[1:]] - sums[offsets[:-1]]) // counts, 40))
    levels += [(20 * _repeated(words, size)).astype(np.int64) for size in (1, 3)]
    hashes, owners = [mix(words.hashes)], [words.owners()]
    for level, kind in zip(levels, _STATISTICS):
        for i, least in enumerate(_THRESHOLDS):
            owners.append(np.flatnonzero(level >= least))
            hashes.append(np.full(len(owners[-1]), mix(kind + seeds(i + 1, 32)[i:])[0]))
    return np.concatenate(hashes), np.concatenate(owners)


def score_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 8000, features: int = 200, rank: int = 4
) -> DataFrame:
    """All rows with a new column ``score``, the probability that the text is of good quality.

    ``labels`` holds ``key`` and ``label`` (0 or 1) for some documents; about ``sample`` of them are
    learned from, and nothing but texts enters a score. Null and empty texts are scored by their
    structure alone. An existing column named ``score`` is replaced.
    """
    texts, known = labelled_sample(docs, labels, key, text, label, sample)
    model = fit_classifier(texts, known, text_features, features, rank)
    return docs.withColumn("score", score_column(model)(F.col(text)))
