"""Reference SQL (DuckDB dialect) for ingestion of landed CSV lines."""

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _clean(x: str) -> str:
    t = _TRIM.format(x=x)
    return (f"CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
            f"THEN {t}[2:length({t}) - 1] ELSE {t} END")


def _ok(n: str, v: str) -> str:
    ints = {"ip": 4294967295, "app": 65535, "device": 65535, "os": 65535, "channel": 65535,
            "is_attributed": 1, "click_id": 9223372036854775807}
    cases = " ".join(
        f"WHEN {n} = '{c}' THEN regexp_full_match({v}, '[0-9]{{1,38}}') "
        f"AND coalesce(TRY_CAST({v} AS HUGEINT) <= {hi}, false)" for c, hi in ints.items())
    times = (f"WHEN {n} IN ('click_time', 'attributed_time') THEN "
             f"regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
             f"AND TRY_STRPTIME({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL")
    return f"({v} = '' OR CASE {cases} {times} ELSE true END)"


CHECKED_LINES_SQL = f"""
WITH h AS (SELECT source_file,
                  list_transform(string_split(regexp_replace(line, '^﻿', ''), ','),
                                 lambda x: lower({_TRIM.format(x='x')})) AS names
           FROM click_lines WHERE line_no = 1),
     d AS (SELECT l.source_file, l.line_no, l.line, h.names,
                  list_transform(string_split(l.line, ','), lambda x: {_clean('x')}) AS fields
           FROM click_lines l LEFT JOIN h USING (source_file)
           WHERE l.line_no > 1 AND {_TRIM.format(x='l.line')} <> ''),
     c AS (SELECT *, coalesce(len(fields) = len(names), false) AS count_ok,
                  list_filter(list_zip(names, fields), lambda p: NOT {_ok('p[1]', 'p[2]')}) AS failing
           FROM d)
SELECT *, CASE WHEN NOT count_ok THEN 'field_count' WHEN len(failing) > 0 THEN 'bad_value' END AS reason,
       CASE WHEN count_ok AND len(failing) > 0 THEN failing[1][1] END AS bad_column
FROM c
"""


def _field(name: str) -> str:
    return (f"CASE WHEN list_position(names, '{name}') IS NOT NULL "
            f"THEN nullif(fields[list_position(names, '{name}')], '') END")


BAD_LINES_SQL = f"""
SELECT source_file, line_no, line, reason, bad_column FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL
"""

INGEST_TRAIN_SQL = f"""
SELECT source_file, line_no,
       CAST({_field('ip')} AS BIGINT) AS ip, CAST({_field('app')} AS INT) AS app,
       CAST({_field('device')} AS INT) AS device, CAST({_field('os')} AS INT) AS os,
       CAST({_field('channel')} AS INT) AS channel,
       CAST({_field('click_time')} AS TIMESTAMP) AS click_time,
       CAST({_field('attributed_time')} AS TIMESTAMP) AS attributed_time,
       CAST({_field('is_attributed')} AS INT) AS is_attributed
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL AND starts_with(source_file, 'landing/train/')
"""

INGEST_TEST_SQL = f"""
SELECT source_file, line_no,
       CAST({_field('ip')} AS BIGINT) AS ip, CAST({_field('app')} AS INT) AS app,
       CAST({_field('device')} AS INT) AS device, CAST({_field('os')} AS INT) AS os,
       CAST({_field('channel')} AS INT) AS channel,
       CAST({_field('click_time')} AS TIMESTAMP) AS click_time,
       CAST({_field('click_id')} AS BIGINT) AS click_id
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL AND starts_with(source_file, 'landing/test/')
"""

PARSE_CLICK_TIME_SQL = f"""
SELECT source_file, line_no, {_field('click_time').replace('nullif(', '(').replace(", '')", ')')} AS click_time_text,
       CASE WHEN regexp_full_match({_field('click_time')}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN TRY_STRPTIME({_field('click_time')}, '%Y-%m-%d %H:%M:%S') END AS click_time
FROM ({CHECKED_LINES_SQL}) WHERE count_ok AND starts_with(source_file, 'landing/train/')
"""

INFERRED_TYPES_SQL = f"""
WITH h AS (SELECT source_file,
                  list_transform(string_split(regexp_replace(line, '^﻿', ''), ','),
                                 lambda x: {_TRIM.format(x='x')}) AS written
           FROM click_lines WHERE line_no = 1),
     hx AS (SELECT source_file, unnest(written) AS column_name, generate_subscripts(written, 1) AS field_no FROM h),
     cells AS (SELECT source_file, unnest(fields) AS v, generate_subscripts(fields, 1) AS field_no
               FROM ({CHECKED_LINES_SQL}) WHERE count_ok),
     stats AS (SELECT source_file, field_no,
                      bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS i32,
                      bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS i64,
                      bool_and(regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS dec,
                      bool_and(regexp_full_match(v, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                               AND TRY_STRPTIME(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS ts
               FROM cells WHERE v <> '' GROUP BY ALL)
SELECT hx.source_file, CAST(hx.field_no AS INT) AS field_no, hx.column_name,
       CASE WHEN i32 THEN 'INT' WHEN i64 THEN 'BIGINT' WHEN dec THEN 'DOUBLE' WHEN ts THEN 'TIMESTAMP'
            ELSE 'STRING' END AS inferred_type
FROM hx LEFT JOIN stats USING (source_file, field_no)
"""
