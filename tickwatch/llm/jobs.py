"""Corpus jobs over stored tables: each takes (spark, folder) and returns its report.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``conversations``
as Parquet. Reports carry counts and digests by which a run can be compared
with another; the operators behind them return texts, spans and layouts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    alignment,
    compression_quality,
    decontamination,
    jaccard_join,
    labelled,
    language,
    packing,
    personal_data,
    pieces,
    quality_rules,
    repeats,
    secret_scan,
    toxicity,
)

FOLDS, LANGUAGE_FOLDS, HELD_OUT_LANGUAGE = 5, 4, 2
GOOD, TOXIC = 0.3, 0.5  # scores from which a text is taken as good, or as toxic


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; unless told otherwise the one sequences are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _verdicts(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", (labelled.fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each text is of good quality; a fifth of the labels is never learnt from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    sample, share = labelled.labelled_sample(docs, labels.where(labelled.fold(F.col("doc_id"), FOLDS) != 0), "quality",
                                             compression_quality.MOST_LABELLED)
    return _verdicts(compression_quality.score_quality(docs, compression_quality.fit_quality(sample, share)), GOOD)


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each text is toxic; a fifth of the labels is never learnt from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    sample, share = labelled.labelled_sample(docs, labels.where(labelled.fold(F.col("doc_id"), FOLDS) != 0), "toxic",
                                             toxicity.MOST_LABELLED)
    return _verdicts(toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample, share)), TOXIC)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of benchmark items, and how much of them."""
    found = decontamination.find_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        _sha256(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each text holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *(_of_kind(F.col("base"), k).alias(f"n_{k}") for k in personal_data.FORMS),
                        _sha256(_joined(F.col("base"))).alias("base_sha256"), _joined(F.concat("base", "extra")).alias("spans"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of exact and near copies that each document belongs to."""
    return jaccard_join.link_documents(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence, and the place in it, of every piece of every document."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdicts."""
    docs = read_table(spark, root, "documents")
    return quality_rules.judge(docs, quality_rules.fit_cutoffs(docs, read_table(spark, root, "labels")))


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each text holds secrets."""
    found = secret_scan.scan(read_table(spark, root, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *(_of_kind(base, k).alias(f"n_{k}") for k in secret_scan.KINDS[:3]),
                        _sha256(_joined(base)).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def text_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text; a quarter of the documents is never learnt from."""
    docs = read_table(spark, root, "documents")
    held_out = labelled.fold(F.col("doc_id"), LANGUAGE_FOLDS) == HELD_OUT_LANGUAGE
    found = language.identify(docs, language.fit_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies go together in each text, and how common these links are in all texts."""
    aligned = alignment.align(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    hashed = F.when(F.col("n_groups") > 0, _sha256(F.col("groups"))).otherwise("")
    return alignment.count_links(aligned.withColumn("groups_sha256", hashed).drop("groups"))


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of each text, and the text that they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode(read_table(spark, root, "documents").select("doc_id", "text"), model)
    digests = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                             _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"))
    return pieces.decode(digests, model).select("doc_id", "n_tokens", "ids_sha256", _sha256(F.col("decoded")).alias("decoded_sha256"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in each text: their number, the one of most repeats, and digests of all and of the text without repeats."""
    found = repeats.collapse_runs(docs)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                                r["period"].cast("string")), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        _sha256(F.array_join(listed, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))
