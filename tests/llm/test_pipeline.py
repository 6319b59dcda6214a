"""Each stage of the pipeline on odd rows and on columns with names that stages use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from meetpulse.llm.bpe_lexicon import merges
from meetpulse.session import ensure_checkpoint_dir
from tests.conftest import tables
from tests.llm.conftest import ODD_TEXTS

D = tables("sf0.001")


@pytest.fixture(scope="module")
def docs(spark):
    """The landed documents, with odd texts, repeated rows, and rows without an id."""
    ensure_checkpoint_dir(spark)
    landed = spark.read.parquet(f"{D}/documents.parquet")
    made_up = [(10**9 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (None, None)]
    odd = spark.createDataFrame(made_up * 2, "doc_id bigint, text string")
    both = landed.unionByName(odd, allowMissingColumns=True)
    return both.select("*", F.lit("a").alias("row_key"), F.lit("b").alias("leak"),
                       F.lit("c").alias("fingerprint"), F.lit(4).alias("score"))


def kept(stage, docs):
    found = stage(docs.sparkSession, docs, D)
    assert found.columns == docs.columns
    rows = found.collect()
    assert {(r.row_key, r.leak, r.fingerprint, r.score) for r in rows} == {("a", "b", "c", 4)}
    return rows


def test_language_stage_drops_texts_without_letters(docs):
    rows = kept(pipeline.keep_known_languages, docs)
    assert len(rows) > 150 and all(any(map(str.isalpha, r.text)) for r in rows)


def test_quality_stage_keeps_good_documents(spark, docs):
    found = {r.doc_id for r in kept(pipeline.keep_good_quality, docs)}
    labels = spark.read.parquet(f"{D}/labels.parquet").where("quality is not null").collect()
    assert sum((r.doc_id in found) == (r.quality == 1) for r in labels) > 0.9 * len(labels)


def test_copies_stage_keeps_one_of_each_group(docs):
    rows = kept(pipeline.keep_one_of_near_copies, docs)
    texts = [r.text for r in rows]
    assert len(texts) == len(set(texts))
    assert set(texts) <= {r.text for r in docs.collect()} and "漢字 かな 🙂" in texts


def test_leaks_stage_drops_documents_with_an_item(spark, docs):
    item = spark.read.parquet(f"{D}/benchmark.parquet").head()
    leak = docs.limit(1).withColumn("text", F.lit(f"See this question. {item.text} That is all."))
    before = kept(pipeline.drop_benchmark_leaks, docs)
    after = kept(pipeline.drop_benchmark_leaks, docs.union(leak.withColumn("doc_id", F.lit(-5))))
    assert len(before) > 0.8 * docs.count() and len(after) == len(before)


def test_encoding_stage_keeps_texts_intact(spark, docs, tokenizer):
    rows = pipeline.encode_for_training(spark, docs, D).collect()
    assert len(rows) == docs.count() and all(r.intact and r.n_tokens == len(r.ids) for r in rows)
    of = merges(tokenizer).bytes
    assert {b"".join(of[i] for i in r.ids).decode() for r in rows} == {
        r.text or "" for r in docs.collect()}


def test_whole_pipeline_on_an_empty_table(spark, docs, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{D}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
