"""From raw documents to training text, in stages that each read what the one before it kept.

Language, quality, near copies and benchmark passages decide which documents
stay; the last stage encodes those. Every stage but the last returns the columns
it was given. Rows are told apart by their id and text together, so documents
without an id, or with one that repeats, are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.llm.bpe_lexicon import bpe_round_trip, compile_lexicon, frequent_units
from meetpulse.llm.common import held_out, read_table
from meetpulse.llm.jobs import quality_labels, tokenizer_path
from meetpulse.llm.language_id import identify_language, train_language_model
from meetpulse.llm.rule_classifier import text_statistics, train_rule_model
from meetpulse.llm.simhash_dedup import fingerprint_classes, simhash
from meetpulse.llm.template_leaks import template_leaks
from meetpulse.operators.joins import broadcast_if_small
from meetpulse.session import ensure_checkpoint_dir, new_work_dir


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that is likelier than all others."""
    model = train_language_model(docs.where(~held_out("doc_id", 4)))
    return docs.where(identify_language("text", model).score >= 0.5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 4))
    model = train_rule_model(quality_labels(docs, labels))
    rows = text_statistics(docs, "text", F.struct("*").alias("row"))
    return rows.where(model.score() >= 0.5).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    ensure_checkpoint_dir(spark)
    marked = docs.select("doc_id", _row_key().alias("row_key"),
                         simhash("text").alias("fingerprint")).checkpoint()
    # Documents without an id come last, so they stay only among themselves.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    best = marked.groupBy("fingerprint").agg(F.min(order).alias("best"))
    kept = (best.join(fingerprint_classes(marked), "fingerprint").groupBy("root")
            .agg(F.min("best").alias("best")).select(F.col("best.row_key").alias("row_key")))
    # Repeats go first, task by task, so that copies of a row never meet in one.
    rows = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    return (rows.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, be it with other values.

    Items of one or two words are ordinary phrases and don't count here.
    """
    ensure_checkpoint_dir(spark)
    leaks = template_leaks(docs.select(_row_key().alias("row_key"), "text"),
                           read_table(spark, tables_dir, "benchmark"), doc_id="row_key", min_words=3)
    found = leaks.select(F.col("doc_id").alias("row_key")).distinct().checkpoint()
    rows = docs.select(_row_key().alias("row_key"), F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(found), "row_key", "left_anti").select("row.*")


def encode_for_training(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document; ``intact`` tells whether they decode to its text."""
    ensure_checkpoint_dir(spark)
    vocabulary = tokenizer_path()
    lexicon = compile_lexicon(frequent_units(docs), vocabulary)
    coded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"),
                        bpe_round_trip("text", lexicon, vocabulary).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"),
                        (F.col("coded.decoded") == F.col("text")).alias("intact"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("BPE encoding", encode_for_training),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
