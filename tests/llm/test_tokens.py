"""Token files, BPE codec and section counts against the tokenizers library."""

import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meetpulse.llm import bpe_lexicon, token_files
from meetpulse.llm.token_attribution import attribute, line_sections, tokens_by_section
from meetpulse.session import work_root
from tests.llm.conftest import ENGLISH


def library_ids(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_token_files_return_every_document(spark, odd, tokenizer):
    path = f"{work_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(odd, path, tokenizer)
    rows = token_files.documents_in(token_files.read_token_files(spark, path)).collect()
    rows.sort(key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    encoded = {}
    for r in odd.collect():
        full = np.array(library_ids(tokenizer, r.text) + [0], "<u4")
        encoded.setdefault(r.doc_id, []).append((len(full), zlib.crc32(full.tobytes())))
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_crc32))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in encoded.items()}


def test_token_files_of_an_empty_table(spark, empty, tokenizer):
    path = f"{work_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(empty, path, tokenizer)
    assert token_files.documents_in(token_files.read_token_files(spark, path)).count() == 0


@pytest.mark.parametrize("values", [
    [], [0], [7], [0, 0, 0], [5, 5, 9, 1000], list(range(0, 5000, 7)), [0, 2 ** 40]])
def test_elias_fano_round_trip(values):
    stored = token_files.EliasFano.from_bytes(
        token_files.EliasFano.of(np.array(values, dtype=np.uint64)).to_bytes())
    assert stored.all().tolist() == values
    assert [stored.select(i) for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert len(token_files.EliasFano.of(ends).to_bytes()) * 8 / len(ends) < 2.6 + np.log2(1000)


def test_bpe_matches_the_library_and_decodes_back(spark, odd, prose_docs, tokenizer):
    docs = odd.select("text").union(prose_docs.select("text"))
    units = bpe_lexicon.frequent_units(docs, min_share=1e-3)
    assert units
    lexicon = bpe_lexicon.compile_lexicon(units, tokenizer)
    rows = docs.select("text", bpe_lexicon.bpe_encode("text", lexicon, tokenizer).alias("ids"))
    rows = rows.select("text", "ids", bpe_lexicon.bpe_decode("ids", tokenizer).alias("back"))
    for r in rows.collect():
        assert r.ids == library_ids(tokenizer, r.text)
        assert r.back == (r.text or "")


def test_bpe_of_an_empty_table(empty, tokenizer):
    lexicon = bpe_lexicon.compile_lexicon(bpe_lexicon.frequent_units(empty), tokenizer)
    assert empty.select(bpe_lexicon.bpe_encode("text", lexicon, tokenizer)).count() == 0


def test_transducer_shares_endings():
    words = {w.encode(): [i] for i, w in enumerate(["walking", "talking", "walked", "talked", "a"])}
    automaton = bpe_lexicon.Transducer.mapped(bpe_lexicon.Transducer.compile(words).to_bytes())
    assert all(automaton.lookup(w) == ids for w, ids in words.items())
    assert automaton.lookup(b"walk") is None and automaton.lookup(b"walkings") is None
    # root, "w"/"t" -> one state each for a, l, k, then the endings and the final state
    assert len(automaton.final) < sum(map(len, words))


def test_sections_add_up_to_the_document(odd, tokenizer):
    counted = odd.select("text", tokens_by_section("text", line_sections("text"), tokenizer).alias("c"))
    for r in counted.collect():
        assert r.c.n_tokens == len(library_ids(tokenizer, r.text)) == sum(r.c.sections.values())


def test_tokens_over_a_boundary_go_to_the_larger_part():
    starts, stops = np.array([0, 3, 5, 9]), np.array([3, 5, 9, 12])
    # Boundaries at 4 (an even split goes to the earlier section), 6 and 12.
    assert attribute(starts, stops, np.array([0, 4, 6, 12])).tolist() == [0, 0, 2, 2]


def test_section_boundary_inside_a_token(spark, tokenizer):
    layout = F.array(F.struct(F.lit("a").alias("name"), F.lit(2).alias("size")),
                     F.struct(F.lit("b").alias("name"), F.lit(9).alias("size")))
    row = spark.createDataFrame([(ENGLISH[4] + " that",)], "text string").select(
        tokens_by_section("text", layout, tokenizer).alias("c")).head()
    assert row.c.sections == {"a": 1, "b": 1} and row.c.n_crossing == 0
