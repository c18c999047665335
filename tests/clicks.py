"""Small hand-made click logs (invented rows) with hand-worked expectations."""

from datetime import datetime

from pyspark.sql import types as T

from clickscope.schemas import TRAIN_SCHEMA

# Eight invented clicks: a duplicate row, midnight, both edges of a two-minute
# bin, an empty bin and the largest unsigned values.
EIGHT = [
    (1, 10, 3, 1, 13, 280, "2021-03-06 23:58:10", None, 0),
    (2, 10, 3, 1, 13, 280, "2021-03-06 23:58:10", None, 0),
    (3, 10, 9, 1, 19, 134, "2021-03-06 23:59:59", "2021-03-07 00:10:00", 1),
    (4, 10, 3, 2, 13, 280, "2021-03-07 00:00:00", None, 0),
    (5, 20, 3, 1, 19, 280, "2021-03-07 00:01:59", None, 0),
    (6, 20, 9, 1, 19, 134, "2021-03-07 00:02:00", "2021-03-07 00:30:00", 1),
    (7, 20, 9, 1, 19, 134, "2021-03-07 00:07:30", None, 0),
    (8, 4294967295, 65535, 1, 13, 280, "2021-03-07 00:07:45", None, 0),
]

NULL_APP = (9, 10, None, 1, 13, 280, "2021-03-07 00:00:30", None, 0)


def ts(text):
    return None if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def frame(spark, rows):
    data = [r[:6] + (ts(r[6]), ts(r[7]), r[8]) for r in rows]
    return spark.createDataFrame(data, TRAIN_SCHEMA)
