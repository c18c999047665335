"""Landed CSV files, given as one row per text line: ``(source_file, line_no, line)``.

Line 1 of each file is its header.  Headers lose a leading byte-order mark,
are split on commas, trimmed and compared case-insensitively, so columns bind
by name whatever their order in the file.  A data line is valid when it has as
many comma-separated fields as its header and every field, trimmed and with one
enclosing pair of double quotes removed, is empty (null) or fits its column.

All checks are column expressions (including higher-order functions over the
field arrays), so validation runs inside generated JVM code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.time import WALLCLOCK_PATTERN, parse_wallclock
from clickscope.schemas import CLICK_FIELD_TYPES

#: Accepted integer range of each integer column of a click file.
INT_RANGES = {
    "ip": (0, 4294967295),
    "app": (0, 65535),
    "device": (0, 65535),
    "os": (0, 65535),
    "channel": (0, 65535),
    "is_attributed": (0, 1),
    "click_id": (0, 9223372036854775807),
}

#: Columns holding wall-clock times ``yyyy-MM-dd HH:mm:ss``.
TIME_COLUMNS = ("click_time", "attributed_time")

_WS_EDGES = r"^\s+|\s+$"


def trim_ws(col: Column) -> Column:
    """Trim every kind of white space (spaces, tabs, carriage returns) at both ends."""
    return F.regexp_replace(col, _WS_EDGES, "")


def clean_field(col: Column) -> Column:
    """Trimmed field with one enclosing pair of double quotes removed."""
    t = trim_ws(col)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, F.substring(t, 2, F.length(t) - 2)).otherwise(t)


def _int_ok(value: Column, lo: int, hi: int) -> Column:
    as_dec = value.try_cast("decimal(38,0)")
    return value.rlike(r"^[0-9]{1,38}$") & (as_dec >= F.lit(lo)) & (as_dec <= F.lit(hi))


def _time_ok(value: Column) -> Column:
    return value.rlike(WALLCLOCK_PATTERN) & parse_wallclock(value).isNotNull()


def field_ok(name: Column, value: Column) -> Column:
    """Whether ``value`` (already cleaned) fits the column called ``name``.

    Empty values are nulls and always fit; unknown column names accept anything.
    """
    check = F.lit(True)
    for col_name, (lo, hi) in INT_RANGES.items():
        check = F.when(name == col_name, _int_ok(value, lo, hi)).otherwise(check)
    for col_name in TIME_COLUMNS:
        check = F.when(name == col_name, _time_ok(value)).otherwise(check)
    return (value == "") | F.coalesce(check, F.lit(False))


def headers(lines: DataFrame) -> DataFrame:
    """``(source_file, names)``: each file's header names, trimmed and lower case."""
    head = lines.where(F.col("line_no") == 1)
    raw = F.regexp_replace(F.col("line"), "^﻿", "")
    names = F.transform(F.split(raw, ",", -1), lambda x: F.lower(trim_ws(x)))
    written = F.transform(F.split(raw, ",", -1), lambda x: trim_ws(x))
    return head.select("source_file", names.alias("names"), written.alias("written_names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines with their header names and cleaned fields."""
    body = lines.where((F.col("line_no") > 1) & (trim_ws(F.col("line")) != ""))
    joined = body.join(headers(lines), "source_file", "left")
    fields = F.split(F.col("line"), ",", -1)
    return joined.withColumn("fields", F.transform(fields, clean_field))


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (null, 'field_count' or 'bad_value') and ``bad_column``."""
    count_ok = F.coalesce(F.size("fields") == F.size("names"), F.lit(False))
    pairs = F.arrays_zip(F.col("names").alias("n"), F.col("fields").alias("v"))
    failing = F.filter(pairs, lambda p: ~field_ok(p["n"], p["v"]))
    first_bad = F.element_at(failing, 1)["n"]
    reason = F.when(~count_ok, "field_count").when(F.size(failing) > 0, "bad_value")
    return parsed.withColumns({
        "reason": reason,
        "bad_column": F.when(count_ok & (F.size(failing) > 0), first_bad)})


def field(name: str) -> Column:
    """The cleaned field of column ``name`` (null when the file lacks the column)."""
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def typed_value(name: str) -> Column:
    """Column ``name`` of a valid line, converted to its declared type."""
    text = field(name)
    text = F.when(text != "", text)
    if name in TIME_COLUMNS:
        return parse_wallclock(text).alias(name)
    return text.cast(CLICK_FIELD_TYPES[name]).alias(name)


def quarantine(checked: DataFrame) -> DataFrame:
    """Invalid lines: file, line number, the line as written, reason and first bad column."""
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason", "bad_column")


def typed_clicks(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Valid lines as typed rows: ``source_file``, ``line_no`` and ``columns``."""
    valid = checked.where(F.col("reason").isNull())
    return valid.select("source_file", "line_no", *[typed_value(c) for c in columns])


def infer_types(lines: DataFrame) -> DataFrame:
    """Per file and header field: the narrowest of INT, BIGINT, DOUBLE, TIMESTAMP,
    STRING fitting every non-empty value of lines with the header's field count."""
    parsed = data_lines(lines).where(F.size("fields") == F.size("names"))
    cells = parsed.select("source_file", F.posexplode("fields").alias("pos", "v")).where(F.col("v") != "")
    v = F.col("v")
    is_int = v.rlike(r"^[+-]?[0-9]+$")
    stats = cells.groupBy("source_file", "pos").agg(
        F.bool_and(is_int & v.try_cast("int").isNotNull()).alias("i32"),
        F.bool_and(is_int & v.try_cast("bigint").isNotNull()).alias("i64"),
        F.bool_and(v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")).alias("dec"),
        F.bool_and(_time_ok(v)).alias("ts"))
    head = headers(lines).select("source_file", F.posexplode("written_names").alias("pos", "column_name"))
    joined = head.join(stats, ["source_file", "pos"], "left")
    kind = (F.when(F.col("i32"), "INT").when(F.col("i64"), "BIGINT").when(F.col("dec"), "DOUBLE")
            .when(F.col("ts"), "TIMESTAMP").otherwise("STRING"))
    return joined.select("source_file", (F.col("pos") + 1).cast("int").alias("field_no"),
                         "column_name", kind.alias("inferred_type"))
