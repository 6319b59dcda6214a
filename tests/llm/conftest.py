"""Small document tables with odd rows. All texts are made up for the tests."""

import os
import random

import pytest

from tests.conftest import spark

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "score string, words string, fingerprint string, block string, lines string, label string")
ENGLISH = "the of and to in that is was for on with as by at from this have not are but".split()
GERMAN = "der die und das nicht ein eine mit auf für ist von zu den dem sich des im als auch".split()


def prose(seed: int, words: list[str], size: int) -> str:
    pick = random.Random(seed)
    made = [pick.choice(words) if pick.random() < 0.5 else
            "".join(pick.choice(words)[:3] for _ in range(2)) for _ in range(size)]
    return " ".join(made).capitalize() + "."


def document(doc_id, text, lang=None):
    """A document; columns beyond the usual ones bear names that operators use themselves."""
    return (doc_id, text, lang, "made up", len(text or ""), "a", "b", "c", "d", "e", "f")


ODD_TEXTS = [None, "", " \n\t ", "word", "123 !?", "a  b\n\n c", "é<|endoftext|>x", "漢字 かな 🙂",
             "Released under the MIT License.", "x" * 50_000, "y z " * 20_000,
             prose(1, ENGLISH, 80), prose(1, ENGLISH, 80)]


@pytest.fixture(scope="session")
def odd(spark):
    """Null, empty and long texts, ties, repeated rows and ids, and rows without an id."""
    rows = [document(i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], document(3, "another text"), document(None, "no id"), document(None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def prose_docs(spark):
    """Ordinary documents in two languages."""
    rows = [document(i, prose(i, (ENGLISH, GERMAN)[i % 2], 60 + i % 50), ("en", "de")[i % 2])
            for i in range(400)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
