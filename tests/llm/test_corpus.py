"""Language model, near duplicates, benchmark leaks and divergence rules, by brute force."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meetpulse.llm import backoff_lm, simhash_dedup
from meetpulse.llm.components import connected_components
from meetpulse.llm.divergence_rules import divergence_rules, language_references
from meetpulse.llm.template_leaks import template_leaks
from meetpulse.session import ensure_checkpoint_dir
from tests.llm.conftest import SCHEMA, document, prose, ENGLISH


@pytest.fixture(autouse=True)
def checkpoints(spark):
    ensure_checkpoint_dir(spark)


def brute_force_scores(train, texts, order=3, prior=16.0):
    """``n_tokens, n_known, train_tokens, base_score, score`` by counting plain word tuples."""
    split = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys(b"\t\n\x0b\x0c\r", " ")).split(" ")
    words_of = lambda text: [w for w in split(text) if w] + [None]
    counts = Counter(tuple(words[i:i + size]) for words in map(words_of, train)
                     for size in range(1, order + 1) for i in range(len(words) - size + 1))
    total = sum(n for s, n in counts.items() if len(s) == 1)
    uniform = total + sum(len(s) == 1 for s in counts) + 1

    def probability(context, word):
        if not context:
            return (counts[word,] + 1) / uniform
        return ((counts[*context, word] + prior * probability(context[1:], word))
                / (counts[context] + prior))

    for text in texts:
        words = words_of(text)
        yield (len(words), sum(counts[w,] > 0 for w in words), total,
               sum(math.log10((counts[w,] + 1) / uniform) for w in words),
               sum(math.log10(probability(tuple(words[max(0, i - order + 1):i]), w))
                   for i, w in enumerate(words)))


@pytest.mark.parametrize("order,block,stretch,walk", [
    (3, 1 << 24, 1 << 24, 512), (3, 5_000, 3_000, 7), (1, 5_000, 9_000, 5), (4, 1 << 20, 9_000, 3)])
def test_scores_match_a_plain_model(odd, prose_docs, monkeypatch, order, block, stretch, walk):
    for name, value in [("BLOCK_BYTES", block), ("STRETCH_BYTES", stretch), ("WALK_TOKENS", walk),
                        ("PART_TOKENS", 100 * walk)]:
        monkeypatch.setattr(backoff_lm, name, value)
    docs = odd.union(prose_docs.where("doc_id > 20 and doc_id < 90"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    scores = brute_force_scores([t for i, t in rows if i is not None and i % 3], [t for _, t in rows],
                                order)
    by_row = lambda row: (row[0] is None, row[0], row[1:])
    expected = sorted(((i, *s) for (i, _), s in zip(rows, scores)), key=by_row)
    found = sorted(map(tuple, backoff_lm.score_documents(
        docs, F.col("doc_id") % 3 != 0, order=order).collect()), key=by_row)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    for mine, plain in zip(found, expected):
        assert mine[4:] == pytest.approx(plain[4:])


def test_model_that_learned_nothing(empty, odd):
    rows = backoff_lm.score_documents(odd, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in rows} == {(0, 0, 0.0, 0.0)}
    assert backoff_lm.score_documents(empty, F.lit(True)).count() == 0


def roots_of(size, linked):
    root = list(range(size))
    for _ in range(size):
        for a in range(size):
            root[a] = min(root[b] for b in range(size) if linked[a][b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_near_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 16)
    random = np.random.default_rng(5)
    seeds = random.integers(0, 2 ** 63, 12, dtype=np.uint64)
    values = set(map(int, seeds))
    for _ in range(250):  # walk away from a few seeds, some steps longer than the limit
        value = int(random.choice(list(values)[:60]))
        for bit in random.choice(64, random.integers(1, 6), replace=False):
            value ^= 1 << int(bit)
        values.add(value)
    signed = sorted(np.array(sorted(values), dtype=np.uint64).view(np.int64).tolist())
    linked = [[(a ^ b).bit_count() <= 3 if a ^ b >= 0 else ((a ^ b) % 2 ** 64).bit_count() <= 3
               for b in signed] for a in signed]
    fingerprints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    found = dict(simhash_dedup.fingerprint_classes(fingerprints).collect())
    assert [found[v] for v in signed] == [signed[r] for r in roots_of(len(signed), linked)]


def test_near_duplicates_of_odd_rows(spark, odd, empty):
    text = prose(9, ENGLISH, 400)
    docs = odd.union(spark.createDataFrame([
        document(50, text), document(51, text + " more"), document(52, text.upper())], SCHEMA))
    rows = simhash_dedup.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert group[50] == group[51] == group[52] == 50
    assert group[0] == group[1] == group[2] == 0 and group[11] == group[12] == 11
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_leaks_with_other_values_must_be_consistent(spark, odd, empty):
    item = ("A train leaves Berlin and Anna rides 40 km in it, then another 40 km by bus, "
            "so how far does Anna travel before she is back in her own house again?")
    texts = {
        60: "Some words first. " + item + " Some words after.",
        61: item.replace("40", "75").replace("Anna", "Maria"),
        62: item.replace("40 km in", "75 km in"),  # one of two equal numbers changed
        63: "A train leaves the station and nobody rides in it at all.",
        # Equal values changed to different ones, and few runs without a value.
        64: "A train leaves Berlin and Anna rides 75 km in it, then another 80 km by bus, so how",
    }
    docs = odd.union(spark.createDataFrame([document(*t) for t in texts.items()], SCHEMA))
    benchmark = spark.createDataFrame(
        [(1, item), (2, None), (3, "too short"), (4, "just six words stand in here")],
        "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.same_values for r in template_leaks(docs, benchmark).collect()}
    # All words of 62 but one stand there as they were.
    assert found == {(60, 1): True, (61, 1): False, (62, 1): False}
    assert template_leaks(empty, benchmark).count() == 0
    assert template_leaks(docs, benchmark.where("item_id = 2")).count() == 0


def test_items_that_are_short_or_mostly_numbers(spark):
    """Without a telling template they are found with their own words and values only."""
    items = {1: "Compute 12 34 56 78 90 11 times 5 plus 7", 2: "Who discovered penicillin first?",
             3: "What is 7 times 8", 4: "yes"}
    texts = {
        1: "So now: " + items[1] + ", please.", 2: "He asked: who discovered penicillin first? Nobody knew.",
        3: items[3] + "? And then what?", 4: items[1].replace("56", "57"), 5: "What is 7 times 9",
        6: "who discovered first penicillin", 7: "Yes and no."}
    docs = spark.createDataFrame([document(*t) for t in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = lambda **limits: {(r.doc_id, r.item_id) for r in template_leaks(docs, benchmark, **limits)
                              .where("same_values and covered = 1").collect()}
    assert found() == {(1, 1), (2, 2), (3, 3), (7, 4)}
    assert found(min_words=3) == {(1, 1), (2, 2), (3, 3)}
    # Five words with two values still tell enough to be found with other values.
    changed = template_leaks(docs, benchmark).where("not same_values").collect()
    assert [(r.doc_id, r.item_id) for r in changed] == [(5, 3)]


def test_leaks_with_values_of_another_length(spark):
    item = ("On the first day of the long summer holidays Anna walks from the old mill to the "
            "harbour and back while Peter waits at home with the dog, so who of them has gone "
            "further when the sun goes down behind the hill?")
    longer = item.replace("Anna", "Maria Lopez").replace("Peter", "Old Mr Karl")
    words = longer.split()
    filler = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    apart = " ".join([*words[:18], filler, *words[-12:]])
    docs = spark.createDataFrame([document(1, longer), document(2, apart)], SCHEMA)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    leaks = lambda **limits: {r.doc_id: r.covered for r in
                              template_leaks(docs, benchmark, **limits).collect()}
    parts = leaks(max_shift=0, min_covered=0.01)
    together = leaks(min_covered=0.01)
    assert together[1] > parts[1] + 0.1 and together[2] == parts[2]
    assert set(leaks(min_covered=(parts[1] + together[1]) / 2)) == {1}


def test_divergence_rules_count_exactly(odd, empty, prose_docs):
    references = language_references(prose_docs)
    assert set(references) == {"en", "de"}
    rows = divergence_rules(odd, references).collect()
    assert len(rows) == odd.count()
    texts = {r.doc_id: r.text or "" for r in odd.where("doc_id > 3").collect()}
    for r in rows:
        if r.doc_id not in texts:
            continue
        words = texts[r.doc_id].encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    kept = divergence_rules(prose_docs, references)
    assert kept.where("kept").count() == prose_docs.count()
    shouted = divergence_rules(prose_docs.withColumn("text", F.upper("text")), references)
    assert shouted.where("kept").count() == 0
    assert divergence_rules(empty, language_references(empty)).count() == 0


def test_every_labelled_language_has_a_reference(spark, prose_docs):
    """Russian has a reference if rows are labelled so; Greek has none and isn't judged."""
    russian = "и в не на я что тот быть с он а по это она этот к но они мы весь".split()
    greek = "και το να του η της με που την από για είναι στο ένα τα".split()
    labelled = spark.createDataFrame(
        [document(1000 + i, prose(i, russian, 250), "ru") for i in range(40)], SCHEMA)
    docs = prose_docs.union(labelled)
    references = language_references(docs)
    assert set(references) == {"en", "de", "ru"} and {"the", "der", "что"} <= set(references["ru"][1])
    marks = " ".join("%&$ §§ =+/ 17 {}" for _ in range(100))
    others = spark.createDataFrame(
        [document(1, prose(3, greek, 300)), document(2, prose(99, russian, 300)),
         document(3, " ".join(f"{i}{marks[i % 40:i % 40 + 9]}" for i in range(300)))], SCHEMA)
    kept = {r.doc_id: r.kept for r in divergence_rules(others, references).collect()}
    assert kept == {1: True, 2: True, 3: False}
    assert divergence_rules(labelled, references).where("not kept").count() == 0
