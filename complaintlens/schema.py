"""Schemas of the complaint record and the landed tables.

A complaint record has 19 nullable fields: 18 strings and the boolean
``has_narrative``. Ids, dates, ZIP codes and Yes/No flags stay text, exactly
as the search API serves them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 record fields, in the order the API documents them.
RECORD_FIELDS: tuple[str, ...] = (
    "company",
    "company_public_response",
    "company_response",
    "complaint_id",
    "complaint_what_happened",
    "consumer_consent_provided",
    "consumer_disputed",
    "date_received",
    "date_sent_to_company",
    "has_narrative",
    "issue",
    "product",
    "state",
    "sub_issue",
    "sub_product",
    "submitted_via",
    "tags",
    "timely",
    "zip_code",
)

BOOLEAN_FIELDS = frozenset({"has_narrative"})

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.BooleanType() if name in BOOLEAN_FIELDS else T.StringType(), True)
        for name in RECORD_FIELDS
    ]
)

# Stored complaints: the record plus the batch it was written under.
STORED_COLUMNS: tuple[str, ...] = RECORD_FIELDS + ("batch_id",)

STORED_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField("batch_id", T.IntegerType(), True)])

# One row per HTTP request of a load.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("batch_id", T.IntegerType(), False),
        T.StructField("window_start", T.DateType(), False),
        T.StructField("window_end", T.DateType(), False),
        T.StructField("frm", T.IntegerType(), False),
        T.StructField("size", T.IntegerType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("network_error", T.StringType(), True),
    ]
)

# One row per message consumed from the change topic.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), False),
        T.StructField("kafka_offset", T.LongType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("kafka_ts", T.TimestampType(), False),
    ]
)
