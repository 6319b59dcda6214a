"""Runnable jobs of the text operators over a folder of landed tables.

Each job applies one operator to the whole ``documents`` table. Models learn
only from the documents outside a held-out fold, so that a result can be judged
on documents that its model has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.llm.backoff_lm import score_documents
from meetpulse.llm.bpe_lexicon import bpe_round_trip, compile_lexicon, frequent_units
from meetpulse.llm.common import held_out, read_table
from meetpulse.llm.divergence_rules import divergence_rules, language_references
from meetpulse.llm.language_id import identify_language, train_language_model
from meetpulse.llm.lexical_search import search_documents
from meetpulse.llm.license_scan import license_scan
from meetpulse.llm.range_shards import range_shards
from meetpulse.llm.rule_classifier import text_statistics, train_rule_model
from meetpulse.llm.simhash_dedup import near_duplicates
from meetpulse.llm.template_leaks import template_leaks
from meetpulse.llm.token_attribution import line_sections, tokens_by_section
from meetpulse.llm.token_files import documents_in, read_token_files, write_token_files
from meetpulse.session import ensure_checkpoint_dir, new_work_dir


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                path: str | None = None) -> DataFrame:
    """Write every document's token ids to token files and list what the files hold.

    ``start`` is the document's place in the concatenation of all ids.
    """
    path = path or new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path,
                      tokenizer or tokenizer_path())
    return documents_in(read_token_files(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out("doc_id", 4)))
    return (docs.select("doc_id", held_out("doc_id", 4).alias("held_out"),
                        identify_language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document.

    ``score`` is the largest share of a notice that the document covers.
    """
    places, spans = F.col("scan.places"), F.col("scan.spans")
    return (read_table(spark, tables_dir, "documents")
            .select("doc_id", license_scan("text").alias("scan"))
            .select("doc_id", F.col("scan.n_words").alias("n_words"),
                    F.size(places).cast("bigint").alias("n_base"),
                    F.array_min(places.start).alias("first_word"),
                    F.array_max(places.start).alias("last_word"),
                    _joined(places.label).alias("base_labels"),
                    _joined(F.concat(places.label, spans.label)).alias("labels"),
                    F.coalesce(F.array_max(spans.covered), F.lit(0.0)).alias("score"),
                    spans.alias("spans")))


def _joined(labels):
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned outside the held-out fold."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents")
    held = held_out("doc_id", 7)
    return score_documents(docs, ~held).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def encoded_documents(spark: SparkSession, tables_dir: str,
                      vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ensure_checkpoint_dir(spark)
    vocabulary = vocabulary or tokenizer_path()
    docs = read_table(spark, tables_dir, "documents")
    lexicon = compile_lexicon(frequent_units(docs), vocabulary)
    coded = docs.select("doc_id", bpe_round_trip("text", lexicon, vocabulary).alias("coded"))
    listed = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("coded.ids").cast("bigint").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that its links lead to."""
    ensure_checkpoint_dir(spark)
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document and its distance from its language's usual text."""
    docs = read_table(spark, tables_dir, "documents")
    return divergence_rules(docs, language_references(docs))


def quality_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, label)`` of documents with a quality label; the lower of several labels counts."""
    marked = labels.groupBy("doc_id").agg(F.min("quality").alias("label")).where("label is not null")
    return docs.join(marked, "doc_id").select("text", "label")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by rules learned outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 4))
    model = train_rule_model(quality_labels(docs, labels))
    return (text_statistics(docs, "text", F.col("doc_id"))
            .select("doc_id", held_out("doc_id", 4).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def section_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, in all and in its title, notices, tables and body."""
    counted = read_table(spark, tables_dir, "documents").select("doc_id", tokens_by_section(
        "text", line_sections("text"), tokenizer or tokenizer_path()).alias("found"))
    of = lambda name: F.coalesce(F.try_element_at("found.sections", F.lit(name)), F.lit(0))
    return counted.select("doc_id", "found.n_tokens", "found.n_crossing",
                          *(of(name).alias(f"{name}_tokens")
                            for name in ("title", "notice", "table", "body")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with their own or with changed values."""
    return template_leaks(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in shards that hold about equally many bytes.

    Copies of a text lie together, unless there are too many for one shard.
    """
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return range_shards(rows, shards, "size", "text_hash").select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, tables_dir: str, most: int = 50) -> DataFrame:
    """The documents that rank highest for the words of each benchmark item."""
    ensure_checkpoint_dir(spark)
    return search_documents(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "benchmark"), most)
