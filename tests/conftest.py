import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("clickscope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and \
            not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clickscope-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf01):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["train_clicks", "test_clicks", "click_lines", "model_scores", "blend_weights", "round_metrics"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def same_rows(df, con, sql):
    """Compare a Spark result with DuckDB SQL as multisets of rows (columns by name)."""
    got = df.collect()
    cols = df.columns
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    assert set(cols) == set(ref_cols), (cols, ref_cols)
    ref_rows = [tuple(r[ref_cols.index(c)] for c in cols) for r in ref.fetchall()]
    a = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in ref_rows), key=repr)
    assert len(a) == len(b)
    assert a == b
