"""Helpers shared by the text operators: reading documents, hold-out folds, raw text bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meetpulse.sources.paths import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII white space: what separates words.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: str | Column, folds: int, fold: int = 2) -> Column:
    """True for the documents whose CRC-32 of the id falls in the held-out fold.

    A document without an id is never held out.
    """
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % folds == fold, F.lit(False))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that word identity does not depend on a locale."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column) -> Column:
    """The words of a text, separated by ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def bounded_sample(rows: DataFrame, total: int, most: int, text: str) -> DataFrame:
    """At most ``most`` of about ``total`` rows, picked by a hash of their text.

    The pick is random but the same in each run. Copies of a text count once.
    """
    share = min(1.0, 1.2 * most / max(total, 1))
    picked = rows.where(F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    return picked.distinct().orderBy(F.xxhash64(text), *rows.columns).limit(most)


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; a null text is empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def texts(column: pa.Array) -> Iterator[str]:
    """Each text, one at a time; a null text is empty."""
    for value in column:
        yield value.as_py() or ""


def give_back_memory() -> None:
    """Return to the system what a worker has freed.

    Workers live on between stages beside the JVM, so what idle ones still hold adds up.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # GNU systems
        trim(0)
