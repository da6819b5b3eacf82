"""From raw documents to training shards: one stage after another, each a table that the next one reads.

``run(spark, folder)`` applies the stages to ``documents``. A stage takes (spark, docs, folder) and
returns the rows to go on with; its result is stored as Parquet before the next stage starts, so a lost
executor costs a stage's own work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontamination, mixing, near_dedup, quality_classifier, sharding
from panelkit.storage import materialize

# The columns of a document.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = docs.select(*COLUMNS)
    return quality_classifier.score_quality(docs, labels).where("score >= 0.3").drop("score")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, as ids can be null or repeated. Stored, because the
    numbers would change if they were computed again."""
    return materialize(docs.select(*COLUMNS).withColumn("row_id", F.monotonically_increasing_id()))


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` except those whose row_id is in ``unwanted``. The unwanted ids are stored first, so that
    Spark knows their size when it chooses the join."""
    return docs.join(materialize(unwanted.select("row_id").distinct()), "row_id", "left_anti").select(*COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    docs = _numbered(docs)
    classes = materialize(near_dedup.near_duplicate_classes(docs, key="row_id").join(docs.select("row_id", "doc_id"), "row_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    kept = classes.groupBy("class_id").agg(first["row_id"].alias("row_id"))
    return _without(docs, classes.join(kept, "row_id", "left_anti"))


def unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    # The text alone decides, so its digest serves as the id and no numbered copy of the documents is stored.
    docs = docs.select(*COLUMNS).withColumn("row_id", F.sha2("text", 256))
    return _without(docs, decontamination.find_contained_items(docs, items, doc_key="row_id"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' parts that make up the mix of sources, repeats included."""
    return mixing.mix_sources(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix in uniformly random order: each row's shard and slot."""
    return sharding.shuffle_into_shards(docs.select(*COLUMNS), 16, keys=["doc_id", "text"])


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", unleaked),
    ("source mix", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
