"""Reference SQL (DuckDB dialect) for the feature table and its parts."""

TIME_PARTS_SQL = """
SELECT row_no, click_time, CAST(day(click_time) AS INT) AS day, CAST(hour(click_time) AS INT) AS hour
FROM train_clicks
"""

CLICKS_BY_TIME_SQL = """
SELECT row_no, count(*) OVER (PARTITION BY ip, day(click_time), hour(click_time)) AS clickt_ip
FROM train_clicks WHERE ip IS NOT NULL AND click_time IS NOT NULL
"""

CLICKS_BY_FEATURE_SQL = """
SELECT row_no, count(*) OVER (PARTITION BY ip, app) AS clickf_ip
FROM train_clicks WHERE ip IS NOT NULL AND app IS NOT NULL
"""

TRAIN_FEATURES_SQL = """
SELECT row_no, app, device, os, channel, CAST(hour(click_time) AS INT) AS hour,
       count(*) OVER (PARTITION BY ip, day(click_time), hour(click_time)) AS clickt_ip,
       count(*) FILTER (WHERE app IS NOT NULL) OVER (PARTITION BY ip, app) AS clickf_ip,
       is_attributed
FROM train_clicks WHERE ip IS NOT NULL AND click_time IS NOT NULL
QUALIFY app IS NOT NULL
"""

TEST_FEATURES_SQL = """
SELECT click_id, app, device, os, channel, CAST(hour(click_time) AS INT) AS hour,
       count(*) OVER (PARTITION BY ip, day(click_time), hour(click_time)) AS clickt_ip,
       count(*) FILTER (WHERE app IS NOT NULL) OVER (PARTITION BY ip, app) AS clickf_ip
FROM test_clicks WHERE ip IS NOT NULL AND click_time IS NOT NULL
QUALIFY app IS NOT NULL
"""

FIXED_WEIGHT_SQL = """
SELECT row_no, is_attributed, CASE WHEN is_attributed = 1 THEN 9.0 ELSE 1.0 END AS weight FROM train_clicks
"""

BALANCED_WEIGHT_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE is_attributed = 1) AS p,
                  count(*) FILTER (WHERE is_attributed = 0) AS n FROM train_clicks)
SELECT row_no, is_attributed,
       CASE WHEN p = 0 OR n = 0 OR p = n THEN 1.0
            WHEN is_attributed = 1 AND p < n THEN n / p
            WHEN is_attributed = 0 AND n < p THEN p / n
            ELSE 1.0 END AS weight
FROM train_clicks, c
"""

#: Clicks of each click's address, and of its app, in the same day and hour.
CLICKS_BY_TIME_OF_EACH_SQL = """
WITH timed AS (SELECT row_no, ip, app, day(click_time) d, hour(click_time) h FROM train_clicks
               WHERE ip IS NOT NULL AND click_time IS NOT NULL),
by_ip AS (SELECT *, count(*) OVER (PARTITION BY ip, d, h) clickt_ip FROM timed)
SELECT row_no, clickt_ip, count(*) OVER (PARTITION BY app, d, h) clickt_app FROM by_ip WHERE app IS NOT NULL
"""

#: Seconds between neighbouring clicks of one address on one app.
CLICK_GAPS_SQL = """
SELECT row_no, date_sub('second', lag(click_time) OVER w, click_time) seconds_since_previous,
       date_sub('second', click_time, lead(click_time) OVER w) seconds_to_next
FROM train_clicks WHERE ip IS NOT NULL AND app IS NOT NULL AND click_time IS NOT NULL
WINDOW w AS (PARTITION BY ip, app ORDER BY click_time, row_no)
"""
