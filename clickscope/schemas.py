"""Schemas of the click logs and the tables derived from them.

Identifiers of the source logs are unsigned (addresses up to 2**32 - 1,
category ids up to 65535), so they widen to ``BIGINT`` and ``INT``.
"""

from pyspark.sql import types as T

#: Columns of the labelled click log, in table order.
TRAIN_COLUMNS = ["row_no", "ip", "app", "device", "os", "channel",
                 "click_time", "attributed_time", "is_attributed"]

#: Columns of the log to score, in table order.
TEST_COLUMNS = ["click_id", "ip", "app", "device", "os", "channel", "click_time"]

#: Category attributes of a click.
CATEGORY_COLUMNS = ["app", "device", "os", "channel"]

#: The seven model features, in vector order.
FEATURE_COLUMNS = ["app", "device", "os", "channel", "hour", "clickt_ip", "clickf_ip"]

#: Declared Spark type of every click-log column a landed file may carry.
CLICK_FIELD_TYPES = {
    "row_no": T.LongType(),
    "ip": T.LongType(),
    "app": T.IntegerType(),
    "device": T.IntegerType(),
    "os": T.IntegerType(),
    "channel": T.IntegerType(),
    "click_time": T.TimestampNTZType(),
    "attributed_time": T.TimestampNTZType(),
    "is_attributed": T.IntegerType(),
    "click_id": T.LongType(),
}

TRAIN_SCHEMA = T.StructType(
    [T.StructField(c, CLICK_FIELD_TYPES[c]) for c in TRAIN_COLUMNS])

TEST_SCHEMA = T.StructType([T.StructField(c, CLICK_FIELD_TYPES[c]) for c in TEST_COLUMNS])

#: One text line of a landed CSV file.
LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("is_attributed", T.DoubleType()),
])

MODEL_SCORE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("click_id", T.LongType()),
    T.StructField("is_attributed", T.DoubleType()),
])
