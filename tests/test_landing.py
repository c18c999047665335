import pytest

from clickscope.plans import landing, landing_sql
from clickscope.plans.landing import TRAIN_FILE_COLUMNS, checked_lines
from clickscope.sources import landing as lines_mod
from conftest import same_rows

# Invented landed lines: a header with a byte-order mark, blanks and capitals,
# columns in an unusual order, and one line of each kind of defect.
LINES = [
    ("landing/train/a.csv", 1, "﻿ Click_time, IP ,app,device,os,channel,is_attributed"),
    ("landing/train/a.csv", 2, "2026-03-30 08:51:14,5,3,1,13,280,0"),
    ("landing/train/a.csv", 3, ' "2026-03-30 08:51:15" , 6 ,3,1,13,280,1\r'),
    ("landing/train/a.csv", 4, "2026-04-31 08:51:14,5,3,1,13,280,0"),
    ("landing/train/a.csv", 5, "2026-03-30 24:10:00,5,3,1,13,280,0"),
    ("landing/train/a.csv", 6, "2026-03-30 08:51:14;5;3;1;13;280;0"),
    ("landing/train/a.csv", 7, "   "),
    ("landing/train/a.csv", 8, "2026-03-30 08:51:14,5,70000,1,13,280,0"),
    ("landing/train/a.csv", 9, ",,,,,,"),
    ("landing/train/a.csv", 10, "NaT,-1,3,1,13,280,0"),
    ("landing/train/a.csv", 11, "2026-03-30 08:51:14,5,3,1,13,280,0,x"),
]


def test_header_binding_and_validation(spark):
    df = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    checked = {r["line_no"]: (r["reason"], r["bad_column"]) for r in checked_lines(df).collect()}
    assert checked == {
        2: (None, None), 3: (None, None), 4: ("bad_value", "click_time"), 5: ("bad_value", "click_time"),
        6: ("field_count", None), 8: ("bad_value", "app"), 9: (None, None),
        10: ("bad_value", "click_time"), 11: ("field_count", None)}
    typed = {r["line_no"]: r for r in lines_mod.typed_clicks(checked_lines(df), TRAIN_FILE_COLUMNS).collect()}
    assert typed[3]["ip"] == 6 and typed[3]["is_attributed"] == 1
    assert str(typed[3]["click_time"]) == "2026-03-30 08:51:15"
    assert typed[3]["attributed_time"] is None
    assert typed[9]["ip"] is None


@pytest.mark.parametrize("job,sql", [
    (landing.ingest_train_job, landing_sql.INGEST_TRAIN_SQL),
    (landing.ingest_test_job, landing_sql.INGEST_TEST_SQL),
    (landing.bad_line_job, landing_sql.BAD_LINES_SQL),
    (landing.parse_click_time_job, landing_sql.PARSE_CLICK_TIME_SQL),
])
def test_ingestion_matches_sql(spark, sf01, duck, job, sql):
    same_rows(job(spark, sf01), duck, sql)


def test_every_line_accounted_for(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/click_lines.parquet").where("source_file like 'landing/train/%'")
    typed, bad = landing.ingest_lines(lines, TRAIN_FILE_COLUMNS, str(tmp_path / "out"))
    blank = lines.where("line_no > 1").where(lines_mod.trim_ws(lines["line"]) == "").count()
    headers = lines.where("line_no = 1").count()
    assert spark.read.parquet(typed).count() + spark.read.parquet(bad).count() + blank + headers == lines.count()


def test_inferred_types(spark):
    rows = [("f", 1, "a,b,c,d,e"), ("f", 2, "1,5000000000,1.5,2026-03-30 08:51:14,x"),
            ("f", 3, '2,7,"2",2026-03-30 08:51:15,'), ("f", 4, "3,4")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r["column_name"]: r["inferred_type"] for r in lines_mod.infer_types(df).collect()}
    assert got == {"a": "INT", "b": "BIGINT", "c": "DOUBLE", "d": "TIMESTAMP", "e": "STRING"}


def test_inferred_types_match_sql(spark, sf01, duck):
    same_rows(landing.inferred_types_job(spark, sf01), duck, landing_sql.INFERRED_TYPES_SQL)
