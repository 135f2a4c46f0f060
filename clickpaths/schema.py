"""Schemas shared by the readers, writers and operators.

Clicks travel as JSON objects whose values are all text; they are stored as
text too and only typed when a path operator reads them.
"""

from pyspark.sql import types as T

CLICK_FIELDS = ["epochtime", "userid", "pageid_origin", "pageid_target", "case_status"]

PARTITION_FIELDS = ["year", "month", "day", "hour"]

# A click as it appears on the wire and in the master table: five text fields.
WIRE_CLICK = T.StructType([T.StructField(name, T.StringType()) for name in CLICK_FIELDS])

# The master table: the wire click plus the hour partition values.
MASTER_TABLE = T.StructType(
    WIRE_CLICK.fields + [T.StructField(name, T.IntegerType()) for name in PARTITION_FIELDS]
)

# A click as the path operators see it.
TYPED_CLICK = T.StructType(
    [
        T.StructField("epochtime", T.LongType()),
        T.StructField("userid", T.IntegerType()),
        T.StructField("pageid_origin", T.IntegerType()),
        T.StructField("pageid_target", T.IntegerType()),
        T.StructField("case_status", T.BooleanType()),
    ]
)

# A message of the click topic, as a Kafka source returns it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One line of a JSON-lines click file.
JSON_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# One line of a ranking file: a path and how often it occurred.
RANKING_LINE = T.StructType(
    [
        T.StructField("value", T.ArrayType(T.IntegerType())),
        T.StructField("count", T.LongType()),
    ]
)

# The results store seen as text: one row per line of each stored object.
RESULT_OBJECT = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
