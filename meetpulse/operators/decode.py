"""Decoding raw feed messages into typed RSVP records, and message hygiene."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meetpulse.functions.text import (
    is_json, maybe_not_text, payload_text, sent_text, topic_names,
)
from meetpulse.functions.time import epoch_ms_to_time
from meetpulse.schema import FEED_SCHEMA, RECORD_SCHEMA

#: The field that follows a payload in the parsed list, to show where the payload ended.
END = "-end"


def _text_as_sent(kind: T.DataType) -> T.DataType:
    """The type with text fields as VARIANT, which tells text from a number or an object."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _text_as_sent(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_text_as_sent(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


RECORD_COLUMNS = [
    "msg_id", "rsvp_id", "mtime", "response", "guests", "member_id", "event_id",
    "event_name", "event_time_ms", "group_id", "group_name", "group_city", "group_country",
    "group_state", "topic_names",
]


class _Payloads:
    """Messages whose payload is one whole JSON object, parsed into a schema."""

    def __init__(self, messages: DataFrame, keep: tuple[str, ...], schema: T.StructType):
        text = F.col("_text")
        # One parse reads a payload and shows that it is one whole object: in a list with a
        # closing element, anything missing or added changes where that element is found.
        # Binding it in the explode keeps the optimizer from parsing again for the filter.
        closing = F.xxhash64(text)
        listed = F.from_json(
            F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), closing, F.lit("}]")),
            T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.LongType())])),
            {"allowSingleQuotes": "false"})
        whole = F.filter(F.array(listed), lambda found: (
            (F.size(found) == 2) & (found[1][END] == closing) & found[0].isNotNull()))
        self.rows = (messages.select("msg_id", *keep, payload_text("value").alias("_text"))
                     .select("msg_id", *keep, "_text",
                             F.explode(F.transform(whole, lambda found: found[0])).alias("r")))
        self.schema, self.as_sent = schema, F.from_json(text, _text_as_sent(schema))
        # Event ids are digits sent as text. Where the key stands once, the quote after it tells.
        key = '"event_id"'
        keys = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(key)))
        self.quoted_id = (text.contains(f'{key}:"') & (keys == len(key))
                          & ~text.contains("\\u00"))

    def field(self, path: str) -> Column:
        """A field by its path; text that was sent as another kind is null."""
        value, sent, kind = F.col("r"), self.as_sent, self.schema
        for name in path.split("."):
            value, sent, kind = value[name], sent[name], kind[name].dataType
        return self._typed(kind, value, sent, path)

    def _typed(self, kind: T.DataType, value: Column, sent: Column, path: str) -> Column:
        if isinstance(kind, T.StructType):
            return F.when(value.isNotNull(), F.struct(*(
                self._typed(f.dataType, value[f.name], sent[f.name], f"{path}.{f.name}").alias(f.name)
                for f in kind.fields)))
        if isinstance(kind, T.ArrayType):  # of structs of text
            names = kind.elementType.fieldNames()
            doubtful = F.exists(value, lambda item: reduce(
                or_, (F.coalesce(maybe_not_text(item[n]), F.lit(False)) for n in names)))
            return F.when(doubtful, F.transform(sent, lambda item: F.when(
                item.isNotNull(), F.struct(*(sent_text(item[n]).alias(n) for n in names)))
            )).otherwise(value)
        if not isinstance(kind, T.StringType):
            return value
        doubtful = maybe_not_text(value)
        if path == "event.event_id":
            doubtful = doubtful & ~self.quoted_id
        return F.when(doubtful, sent_text(sent)).otherwise(value)


def decode_archive(messages: DataFrame) -> DataFrame:
    """``msg_id`` and all payload fields of each record, nested as they were sent."""
    payloads = _Payloads(messages, (), FEED_SCHEMA)
    return payloads.rows.select("msg_id", *(payloads.field(n).alias(n)
                                            for n in FEED_SCHEMA.fieldNames()))


def decode_records(messages: DataFrame, keep: tuple[str, ...] = ("kafka_ts",)) -> DataFrame:
    """One typed record per message whose payload is a JSON object.

    A null, empty, cut-off or non-object payload gives no record. A field of
    the wrong JSON type (an id sent as a string) or out of range is null while
    the rest of the record is kept. Text is kept exactly as sent. The result
    also carries ``rsvp_time`` and ``event_time``: the two epoch-ms clocks
    floored to whole seconds.
    """
    payloads = _Payloads(messages, keep, RECORD_SCHEMA)
    field = payloads.field
    return payloads.rows.select(
        "msg_id", *keep,
        field("rsvp_id").alias("rsvp_id"),
        field("mtime").alias("mtime"),
        field("response").alias("response"),
        field("guests").alias("guests"),
        field("member.member_id").alias("member_id"),
        field("event.event_id").alias("event_id"),
        field("event.event_name").alias("event_name"),
        field("event.time").alias("event_time_ms"),
        field("group.group_id").alias("group_id"),
        field("group.group_name").alias("group_name"),
        field("group.group_city").alias("group_city"),
        field("group.group_country").alias("group_country"),
        field("group.group_state").alias("group_state"),
        topic_names(field("group.group_topics")).alias("topic_names"),
        epoch_ms_to_time(F.col("r.mtime")).alias("rsvp_time"),
        epoch_ms_to_time(F.col("r.event.time")).alias("event_time"),
    )


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """First copy of each identical payload: ``msg_id`` (smallest) and ``copies``.

    Payloads are identified by their SHA-256 digest and length rather than by
    the bytes themselves, so the shuffle moves 40 bytes per message instead of
    the whole payload; two different payloads sharing both is not a practical
    possibility. Partial aggregation combines copies map-side.
    """
    value = F.col("value")
    return (messages.where(value.isNotNull())
            .groupBy(F.sha2(value, 256).alias("_digest"), F.length(value).alias("_len"))
            .agg(F.min("msg_id").alias("msg_id"), F.count(F.lit(1)).alias("copies"))
            .select("msg_id", "copies"))


def rsvp_changes(records: DataFrame) -> DataFrame:
    """Records that can change an RSVP's state, as rows of the keyed RSVP table."""
    return (records.where(F.col("rsvp_id").isNotNull() & F.col("mtime").isNotNull())
            .select("rsvp_id",
                    F.struct("mtime", "msg_id", "response", "member_id", "event_id").alias("latest"),
                    F.lit(1).cast("bigint").alias("n_messages")))


def upsert_latest(state: DataFrame) -> DataFrame:
    """Fold rows of the keyed RSVP table into one per ``rsvp_id``.

    The latest state is the greatest ``(mtime, msg_id)``; message counts add
    up. The fold is associative, so a stored table and any number of change
    batches merge in any order to the same answer.
    """
    return (state.groupBy("rsvp_id")
            .agg(F.max("latest").alias("latest"), F.sum("n_messages").alias("n_messages")))


def latest_columns(table: DataFrame) -> DataFrame:
    return table.select("rsvp_id", "latest.mtime", "latest.response", "latest.member_id",
                        "latest.event_id", "n_messages")


def publish_status(messages: DataFrame) -> DataFrame:
    """Landing check of raw lines: blank lines are skipped, the rest are
    ``published`` when they are syntactically valid JSON and ``rejected`` otherwise."""
    text = payload_text("value")
    lines = messages.select("msg_id", text.alias("value"))
    return (lines.where(F.col("value").isNotNull() & ~F.col("value").rlike("^\\s*$"))
            .select("msg_id",
                    F.when(is_json(F.col("value")), F.lit("published"))
                    .otherwise(F.lit("rejected")).alias("status"),
                    "value"))
