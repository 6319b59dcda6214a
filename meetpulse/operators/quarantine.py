"""Validating feed payloads against the feed schema, as sent.

Checks run on the JSON itself, not on the typed decode, so that an id sent as
the string "123" is caught even though it reads as digits. Each failing
message gets the first failing reason in this order: ``empty``, ``not_json``,
``no_mtime``, ``no_rsvp_id``, ``bad_type``.

Each field is looked up by its path in the feed schema, so an unknown field may
have any name and any type, and a key that repeats counts with its last value.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.text import STRICT, is_json_object, payload_text
from meetpulse.schema import FEED_SCHEMA

REASONS = ["empty", "not_json", "no_mtime", "no_rsvp_id", "bad_type"]

# JSON types a present value may have, by declared type. JSON null (VOID) is
# always allowed. Integers that do not fit in 64 bits render as DECIMAL or DOUBLE.
_INTEGER = "BIGINT"
_NUMBER = r"(?:BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"


def _allowed(kind: T.DataType) -> str:
    """Pattern of the JSON type tree that a present field of this type may have."""
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return _INTEGER
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return _NUMBER
    if isinstance(kind, T.StringType):
        return "STRING"
    if isinstance(kind, T.StructType):
        return "OBJECT<.*"
    if isinstance(kind, T.ArrayType):
        # Elements differ in their keys; a known key must have its own type in all of them.
        wrong = "|".join(f"{f.name}: (?!(?:VOID|{_allowed(f.dataType)})[,>])"
                         for f in kind.elementType.fields)
        return f"ARRAY<(?!.*(?:<|, )(?:{wrong}))(?:OBJECT<|VOID>).*"
    raise TypeError(kind)


def _types(fields: list[T.StructField], read) -> Iterator[tuple[Column, T.DataType]]:
    """The JSON type tree of every field, found by its path, with its declared type."""
    for field in fields:
        value = read(field.name)
        yield F.schema_of_variant(value), field.dataType
        if isinstance(field.dataType, T.StructType):
            yield from _types(field.dataType.fields, lambda name, parent=value: F.try_variant_get(
                parent, f"$.{name}", "variant"))


def _missing(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")) == "VOID"


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Every message with its first failing reason, or a null reason when usable."""
    schema = T.StructType([T.StructField(f.name, T.VariantType()) for f in FEED_SCHEMA.fields])
    wrong = F.lit(False)
    for tree, kind in _types(FEED_SCHEMA.fields, lambda name: F.col(f"_fields.{name}")):
        wrong = wrong | F.coalesce(~tree.rlike(f"^(?:VOID|{_allowed(kind)})$"), F.lit(False))
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
              .when(~F.coalesce(is_json_object(F.col("_text")), F.lit(False)), F.lit("not_json"))
              .when(_missing(F.col("_fields.mtime")), F.lit("no_mtime"))
              .when(_missing(F.col("_fields.rsvp_id")), F.lit("no_rsvp_id"))
              .when(wrong, F.lit("bad_type")))
    # The one-element explode keeps the optimizer from copying the parse into every check.
    return (messages.withColumn("_text", payload_text("value"))
            .withColumn("_fields", F.explode(F.array(F.from_json("_text", schema, STRICT))))
            .withColumn("reason", reason).drop("_text", "_fields"))
