"""Schemas of the RSVP feed payload, the hourly fact table and the landed topics."""

from pyspark.sql import types as T

# The JSON payload of one RSVP message. Every field is nullable; ids are
# widened to 64 bits because member and group ids exceed 2^31 in practice.
TOPIC_SCHEMA = T.StructType([
    T.StructField("urlkey", T.StringType()),
    T.StructField("topic_name", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("venue", T.StructType([
        T.StructField("venue_name", T.StringType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("venue_id", T.LongType()),
    ])),
    T.StructField("visibility", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("guests", T.IntegerType()),
    T.StructField("member", T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("photo", T.StringType()),
        T.StructField("member_name", T.StringType()),
    ])),
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("event", T.StructType([
        T.StructField("event_name", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("event_url", T.StringType()),
    ])),
    T.StructField("group", T.StructType([
        T.StructField("group_topics", T.ArrayType(TOPIC_SCHEMA)),
        T.StructField("group_city", T.StringType()),
        T.StructField("group_country", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_lon", T.FloatType()),
        T.StructField("group_urlname", T.StringType()),
        T.StructField("group_lat", T.FloatType()),
        T.StructField("group_state", T.StringType()),
    ])),
])


def _prune(schema: T.StructType, keep: dict) -> T.StructType:
    fields = []
    for f in schema.fields:
        if f.name not in keep:
            continue
        sub = keep[f.name]
        if sub is True:
            fields.append(f)
        elif isinstance(f.dataType, T.ArrayType):
            fields.append(T.StructField(f.name, T.ArrayType(_prune(f.dataType.elementType, sub))))
        else:
            fields.append(T.StructField(f.name, _prune(f.dataType, sub)))
    return T.StructType(fields)


# The leaves the analytics read. Parsing with this narrower schema skips the
# JSON work for venue, photo, urls and coordinates; fields are parsed
# independently, so narrowing never changes the value of a kept field.
RECORD_SCHEMA = _prune(FEED_SCHEMA, {
    "response": True,
    "guests": True,
    "member": {"member_id": True},
    "rsvp_id": True,
    "mtime": True,
    "event": {"event_name": True, "event_id": True, "time": True},
    "group": {
        "group_topics": {"topic_name": True},
        "group_city": True,
        "group_country": True,
        "group_id": True,
        "group_name": True,
        "group_state": True,
    },
})

# Landed message topic: one row per message, as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Hourly fact table, one row per loaded RSVP message.
FACT_COLUMNS = ["group_country", "group_name", "group_state", "topic_name",
                "month", "day", "hour", "time"]
FACT_SCHEMA = T.StructType([
    T.StructField("group_country", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_state", T.StringType()),
    T.StructField("topic_name", T.ArrayType(T.StringType())),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("time", T.TimestampType()),
])

# Landed result topics of the streaming views.
RESULT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# An event card as carried by the data_3 and data_5 result topics. ``time``
# is an ISO-8601 string in data_3, and is named ``human_time`` in data_5.
CARD_FIELDS = ["event_id", "event_name", "time", "topics", "group_name",
               "group_city", "group_country"]
CARD_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("human_time", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("mtime", T.LongType()),
    T.StructField("rsvp_id", T.LongType()),
    T.StructField("copies", T.LongType()),
])

# The union of the five result payloads; each topic uses a subset.
RESULT_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("countrys", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("citys", T.ArrayType(T.StringType())),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_city", T.StringType()),
    T.StructField("group_country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("group_ids", T.ArrayType(T.LongType())),
    T.StructField("group_names", T.ArrayType(T.StringType())),
    T.StructField("group_id", T.LongType()),
    T.StructField("event", T.ArrayType(CARD_SCHEMA)),
    T.StructField("copies", T.LongType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
])

# The key field of each result topic.
RESULT_TOPIC_KEYS = {
    "data_1": "countrys",
    "data_2": "country",
    "data_3": "event_id",
    "data_4": "city",
    "data_5": "group_id",
}
