"""Toxicity of whole texts, robust against disguised words.

Disguised words are restored first (see ``deobfuscation``), under a letter model counted over all texts.
The restored text is scored by the words and word beginnings that tell toxic documents apart, learned
from a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.deobfuscation import Restorer, letter_counts
from panelkit.llm.hashed_model import fit_classifier, labelled_sample, score_column
from panelkit.llm.wordhash import hash_words, mix, seeds

# Whole words, and their first bytes, which carry over between inflected forms.
BEGINNINGS = (None, 5, 7)
_KINDS = seeds(len(BEGINNINGS), 21)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, owners = [], []
    for length, kind in zip(BEGINNINGS, _KINDS):
        words = hash_words(texts, folded=True, prefix=length)
        hashes.append(mix(words.hashes ^ kind))
        owners.append(words.owners())
    return np.concatenate(hashes), np.concatenate(owners)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 8000, features: int = 500
) -> DataFrame:
    """All rows with a new column ``score``, the probability that the text is toxic.

    ``labels`` holds ``key`` and ``label`` (0 or 1) for some documents; about ``sample`` of them are
    learned from, and nothing but texts enters a score. Null and empty texts get the score of a text without
    telling words. An existing column named ``score`` is replaced.
    """
    restorer = Restorer(letter_counts(docs, text))
    texts, known = labelled_sample(docs, labels, key, text, label, sample)
    restored = [t for i in range(0, len(texts), 256) for t in restorer.texts(pa.array(texts[i : i + 256], pa.string())).to_pylist()]
    model = fit_classifier(restored, known, word_features, features, rank=0)
    return docs.withColumn("score", score_column(model, restorer.texts)(F.col(text)))
