"""Schemas and keys of the event, the fact table and the report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight leaves of the event document that the ingest reads. Ids are read
# as text so that both JSON numbers and quoted numbers survive parsing.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("meta", T.StructType([T.StructField("domain", T.StringType()), T.StructField("id", T.StringType())])),
        T.StructField("page_id", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField(
            "performer",
            T.StructType(
                [
                    T.StructField("user_id", T.StringType()),
                    T.StructField("user_text", T.StringType()),
                    T.StructField("user_is_bot", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("rev_timestamp", T.StringType()),
    ]
)

# Columns of a parsed page-creation row, in output order.
PAGE_ROW_COLUMNS = (
    "event_id",
    "page_id",
    "domain",
    "title",
    "user_id",
    "user_name",
    "is_bot",
    "created_at",
    "event_hour",
)

# Columns of the stored append log, in its on-disk order.
PAGE_CREATES_COLUMNS = (
    "page_id",
    "event_id",
    "user_id",
    "domain",
    "title",
    "user_name",
    "is_bot",
    "created_at",
    "event_hour",
    "ingest_batch",
    "ingested_at",
)

PAGE_CREATES_SCHEMA = (
    "page_id BIGINT, event_id STRING, user_id BIGINT, domain STRING, title STRING, user_name STRING, is_bot BOOLEAN, "
    "created_at TIMESTAMP, event_hour TIMESTAMP, ingest_batch BIGINT, ingested_at TIMESTAMP"
)

# The store key of the fact table. Neither domain nor event_id is part of it,
# so two sites creating the same page id in the same second collide.
STORE_KEY = ("event_hour", "created_at", "page_id")

# Schema of the message topic as a Kafka source delivers it, renamed to the
# landed table's column names.
MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "msg_key", "msg_value", "topic_name", "msg_time", "time_type")

# The long form in which the three report tables are read back together.
REPORT_LONG_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("time_start", T.TimestampType()),
        T.StructField("time_end", T.TimestampType()),
        T.StructField("domain", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("page_count", T.LongType()),
        T.StructField("page_titles", T.ArrayType(T.StringType())),
    ]
)
