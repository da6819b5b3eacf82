"""Ready-made jobs over a folder of Parquet tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    decontamination,
    html_extraction,
    mixing,
    near_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    substring_dedup,
    subwords,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into 16 shards of equal row counts."""
    text = F.col("text")
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.shuffle_into_shards(docs, 16, keys=["doc_id"]).withColumn("grown_shard", F.lit(None).cast("int"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    docs = quality_rules.apply_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id",
        quality_rules.word_count(text).alias("n_words"),
        quality_rules.word_characters(text).alias("word_chars"),
        quality_rules.symbol_count(text).alias("n_symbols"),
        quality_rules.duplicate_lines(text).alias("n_dup_lines"),
        quality_rules.repeated_words(text).alias("n_repeat_words"),
        "failed_rule",
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_extraction.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return decontamination.find_contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return docs.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates, named by the class's smallest doc_id."""
    return near_dedup.near_duplicate_classes(_table(spark, folder, "documents"))


def unrepeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that repeat an earlier one are removed."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _fold(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def _scored(docs: DataFrame, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from three of four folds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold(4) != 2)
    return _scored(toxicity.score_toxicity(docs, labels), _fold(4) == 2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from four of five folds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold(5) != 0)
    return _scored(quality_classifier.score_quality(docs, labels), _fold(5) == 0)


def subword_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's tokens, as a count and a digest, and a digest of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = subwords.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model_file).drop("text")
    return subwords.decode_tokens(docs, model_file).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components, as fixed-point codes (64 steps a unit) whitened."""
    vectors = whitening.usable_vectors(_table(spark, folder, "embeddings"), "embedding")
    code = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    codes = vectors.select("vec_id", code.alias("code"))
    fitted = whitening.fit_whitening(codes, "code", 32)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    # Squared distance from the mean, times the square of the count: a whole number. Null beyond 64 bits.
    sums = F.array(*(F.lit(int(s)) for s in fitted.sums))
    exact = "decimal(19,0)"
    squares = F.zip_with("code", sums, lambda x, s: (fitted.count * x - s).cast(exact) * (fitted.count * x - s).cast(exact))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)")).try_cast("long")
    rows = whitening.whiten(codes.withColumn("deviation", deviation), fitted, "code")
    explained = F.array(*(F.lit(float(e)) for e in fitted.explained))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
