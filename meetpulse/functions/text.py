"""Payload text and JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; each invalid byte becomes U+FFFD.

    Without the repair the JSON parser would reject a whole message because
    of one bad byte inside a name.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt_record"}


def is_one_value(text: Column) -> Column:
    """True if the text of a JSON value holds nothing else but white space.

    JSON readers stop after the first value. Followed by another one in brackets, a second
    value makes the list longer, and a bracket that closes too early makes it shorter.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2,
                      F.lit(False))


def is_json(text: Column) -> Column:
    """True when the text is one syntactically valid JSON value of any kind.

    Keys may repeat, which is still valid JSON; text in single quotes is not.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    flaw = F.from_json(wrapped, "`-` string, _corrupt_record string", STRICT)["_corrupt_record"]
    return is_one_value(text) & flaw.isNull()


def is_json_object(text: Column) -> Column:
    """True for one complete JSON object; false for cut-off, non-object or null text."""
    return is_json(text) & text.rlike("^\\s*\\{")


def sent_text(value: Column) -> Column:
    """The text of a VARIANT that holds JSON text; null for a number, object or other kind."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def maybe_not_text(value: Column) -> Column:
    """True if a field read as text may have been sent as a number, object or other kind.

    Such a value starts with a digit, a sign or a bracket, or is one of a few words.
    """
    first = F.ascii(value)
    return ((first < ord("A")) | first.isin(ord("["), ord("{"))
            | value.isin("true", "false", "NaN", "INF", "Infinity"))


def topic_names(group_topics: Column) -> Column:
    """The ``topic_name`` of each topic struct, in order: always an array (null if absent)."""
    return group_topics.getField("topic_name")


def card_json(*cols: Column) -> Column:
    """Serialize columns as one JSON object. Null fields are left out and
    timestamps are written as ISO-8601 UTC strings ending in ``Z``."""
    return F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
                                       "ignoreNullFields": "true"})
