"""Language, quality and licence operators on made-up documents."""

import re

from pyspark.sql import functions as F

from meetpulse.llm import license_scan, rule_classifier
from meetpulse.llm.language_id import identify_language, train_language_model


def test_language_of_unseen_documents(prose_docs):
    model = train_language_model(prose_docs.where("doc_id < 300"))
    rows = prose_docs.where("doc_id >= 300").select(
        "lang", identify_language("text", model).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in rows) >= 0.95 * len(rows)
    assert all(0.5 <= r.p.score <= 1 for r in rows)


def test_rare_language_is_learned_from_a_small_sample(prose_docs):
    rare = F.col("doc_id").isin(11, 13, 15, 17)
    model = train_language_model(prose_docs.where((F.col("lang") == "en") | rare), max_sample=10)
    assert model.languages == ["de", "en"]
    found = prose_docs.where("lang = 'de'").select(identify_language("text", model).lang.alias("l"))
    assert found.where("l = 'de'").count() >= 0.9 * found.count()


def test_language_of_odd_texts(odd, empty, prose_docs):
    model = train_language_model(prose_docs)
    for r in odd.select("text", identify_language("text", model).alias("p")).collect():
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.p.lang in ("en", "de")) == letters and (r.p.score > 0) == letters
    untrained = train_language_model(empty)
    assert {r[0] for r in odd.select(identify_language("text", untrained).lang).collect()} == {"und"}


def test_quality_rules_find_shouting(prose_docs, odd, empty):
    loud = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    labelled = prose_docs.select("doc_id", loud.alias("text"),
                                 (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = rule_classifier.train_rule_model(labelled.where("doc_id < 300"))
    scored = rule_classifier.text_statistics(labelled.where("doc_id >= 300"), "text", F.col("label"))
    rows = scored.select("label", model.score().alias("score")).collect()
    assert sum((r.score >= 0.5) == r.label for r in rows) >= 0.95 * len(rows)
    scores = [r[0] for r in rule_classifier.text_statistics(odd, "text").select(model.score()).collect()]
    assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)
    none = rule_classifier.train_rule_model(empty.withColumn("label", F.lit(1)))
    assert rule_classifier.text_statistics(odd, "text").select(none.score()).distinct().collect() == [(0.5,)]


def places(text, phrase):
    joined = b" " + b" ".join(license_scan.words((text or "").encode())) + b" "
    return len(re.findall(b"(?= " + phrase.encode() + b" )", joined))


def test_licence_phrases_match_plain_search(spark, odd):
    texts = ["MIT License, mit-license. The GNU General Public License", "general public", "mit  LICENSE"]
    docs = odd.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    for r in docs.select("text", license_scan.license_scan("text").alias("s")).collect():
        assert len(r.s.places) == sum(places(r.text, p) for p in license_scan.PHRASES)
        for place in r.s.places:
            assert license_scan.words(r.text.encode())[place.start:]


def test_licence_templates_survive_small_changes(spark):
    _, grant = license_scan.TEMPLATES[1]
    changed = "Foo bar. " + grant.replace("without limitation", "with no limit") + " End."
    row = spark.createDataFrame([(changed,)], "text string").select(
        license_scan.license_scan("text").alias("s")).head()
    assert [s.label for s in row.s.spans] == ["mit"] and row.s.spans[0].covered > 0.9


def test_creative_commons_notices_get_their_own_label(spark):
    names = {"by": "", "by-sa": "-ShareAlike", "by-nd": "-NoDerivatives", "by-nc": "-NonCommercial",
             "by-nc-sa": "-NonCommercial-ShareAlike", "by-nc-nd": "-NonCommercial-NoDerivatives"}
    texts = [(f"cc-{short}", text) for short, name in names.items() for text in (
        f"Notes. This work is licensed under a Creative Commons Attribution{name} 4.0 International License.",
        f"This work is licensed under the Creative Commons Attribution{name} 4.0 International License, see",
        f"Licensed under CC {short.upper()} 4.0. Notes.")]
    found = (spark.createDataFrame(texts, "label string, text string")
             .select("label", license_scan.license_scan("text").spans.label.alias("labels")).collect())
    assert {(r.label, *r.labels) for r in found} == {(f"cc-{short}",) * 2 for short in names}
