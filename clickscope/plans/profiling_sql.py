"""Reference SQL (DuckDB dialect) stating what each exploration report returns.

Tests run these over the same tables, registered as views under their names,
and compare the results with the Spark reports.
"""

NULL_RATE_SQL = """
SELECT column_name, round_even(nulls::DOUBLE / NULLIF(n, 0), 3) AS null_rate
FROM (SELECT count(*) AS n,
             count(*) - count(row_no) AS row_no, count(*) - count(ip) AS ip,
             count(*) - count(app) AS app, count(*) - count(device) AS device,
             count(*) - count(os) AS os, count(*) - count(channel) AS channel,
             count(*) - count(click_time) AS click_time,
             count(*) - count(attributed_time) AS attributed_time,
             count(*) - count(is_attributed) AS is_attributed
      FROM train_clicks)
UNPIVOT (nulls FOR column_name IN (row_no, ip, app, device, os, channel, click_time,
                                   attributed_time, is_attributed))
"""

CARDINALITY_SQL = """
SELECT 'app' AS column_name, count(DISTINCT app) + max(CASE WHEN app IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM train_clicks
UNION ALL SELECT 'device', count(DISTINCT device) + max(CASE WHEN device IS NULL THEN 1 ELSE 0 END) FROM train_clicks
UNION ALL SELECT 'os', count(DISTINCT os) + max(CASE WHEN os IS NULL THEN 1 ELSE 0 END) FROM train_clicks
UNION ALL SELECT 'channel', count(DISTINCT channel) + max(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) FROM train_clicks
"""

VALUE_FREQUENCY_SQL = """
SELECT feature, id, count(*) AS n_clicking
FROM (SELECT app, device, os, channel FROM train_clicks)
UNPIVOT (id FOR feature IN (app, device, os, channel))
GROUP BY feature, id
"""

DAY_HOUR_SQL = """
SELECT CAST(day(click_time) AS INT) AS day, CAST(hour(click_time) AS INT) AS hour, count(*) AS clicks
FROM train_clicks WHERE click_time IS NOT NULL GROUP BY 1, 2
"""

DAY_HOUR_PIVOT_SQL = """
SELECT CAST(hour(click_time) AS INT) AS hour,
       count(*) FILTER (WHERE day(click_time) = 1) AS day_1,
       count(*) FILTER (WHERE day(click_time) = 2) AS day_2,
       count(*) FILTER (WHERE day(click_time) = 29) AS day_29,
       count(*) FILTER (WHERE day(click_time) = 30) AS day_30,
       count(*) FILTER (WHERE day(click_time) = 31) AS day_31
FROM train_clicks WHERE click_time IS NOT NULL GROUP BY 1
"""

TWO_MINUTE_SQL = """
WITH b AS (SELECT time_bucket(INTERVAL 2 MINUTE, click_time) AS bin_start FROM train_clicks
           WHERE click_time IS NOT NULL),
     s AS (SELECT unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 2 MINUTE)) AS bin_start FROM b)
SELECT s.bin_start, count(b.bin_start) AS clicks FROM s LEFT JOIN b USING (bin_start) GROUP BY 1
"""

TIME_SPINE_SQL = """
SELECT unnest(generate_series(min(click_time), max(click_time), INTERVAL 1 HOUR)) AS tick
FROM train_clicks HAVING min(click_time) IS NOT NULL
"""

ENTITY_TOTALS_SQL = """
SELECT ip, count(*) AS clicks, sum(is_attributed) AS conversions
FROM train_clicks WHERE ip IS NOT NULL GROUP BY ip
"""

CLICKS_PER_ENTITY_SQL = """
SELECT count(*) AS row_count,
       count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS distinct_ips,
       count(*) / NULLIF(count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END), 0) AS clicks_per_ip
FROM train_clicks
"""

TIME_ORDER_SQL = """
SELECT row_no, click_time, row_number() OVER (ORDER BY click_time ASC NULLS LAST, row_no) AS place
FROM train_clicks
"""

TOP_CLICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, ip) AS INT) AS place, ip, clicks, conversions
FROM (SELECT ip, count(*) AS clicks, sum(is_attributed) AS conversions
      FROM train_clicks WHERE ip IS NOT NULL GROUP BY ip)
QUALIFY place <= 20
"""

TOP_CONVERSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY conversions DESC, ip) AS INT) AS place, ip, clicks, conversions
FROM (SELECT ip, count(*) AS clicks, sum(is_attributed) AS conversions
      FROM train_clicks WHERE ip IS NOT NULL GROUP BY ip)
QUALIFY place <= 10
"""

BURSTY_VALUES_SQL = """
WITH p AS (SELECT feature, value, day(click_time) AS d, hour(click_time) AS h
           FROM (SELECT click_time, ip, CAST(app AS BIGINT) AS app, CAST(device AS BIGINT) AS device,
                        CAST(os AS BIGINT) AS os, CAST(channel AS BIGINT) AS channel
                 FROM train_clicks WHERE click_time IS NOT NULL)
           UNPIVOT (value FOR feature IN (ip, app, device, os, channel))),
     hourly AS (SELECT feature, value, d, h, count(*) AS n FROM p GROUP BY ALL),
     v AS (SELECT feature, value, sum(n * n) AS burst, sum(n) AS clicks FROM hourly GROUP BY ALL)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY burst DESC, value) AS INT) AS place,
       value, burst, clicks
FROM v QUALIFY place <= 10
"""

CONVERSION_SQL = """
SELECT feature, value, count(*) AS clicks, sum(is_attributed) AS conversions,
       sum(is_attributed) / count(*) AS conversion_rate
FROM (SELECT is_attributed, app, device, os, channel, CAST(hour(click_time) AS INT) AS hour FROM train_clicks)
UNPIVOT (value FOR feature IN (app, device, os, channel, hour))
GROUP BY feature, value
"""

VALUE_SHIFT_SQL = """
WITH a AS (SELECT feature, value, count(*) AS r FROM (SELECT app, device, os, channel FROM train_clicks)
           UNPIVOT (value FOR feature IN (app, device, os, channel)) GROUP BY ALL),
     b AS (SELECT feature, value, count(*) AS r FROM (SELECT app, device, os, channel FROM test_clicks)
           UNPIVOT (value FOR feature IN (app, device, os, channel)) GROUP BY ALL),
     ta AS (SELECT feature, sum(r) AS t FROM a GROUP BY feature),
     tb AS (SELECT feature, sum(r) AS t FROM b GROUP BY feature),
     k AS (SELECT feature, value FROM a UNION SELECT feature, value FROM b)
SELECT k.feature, k.value,
       coalesce(a.r, 0) / ta.t AS train_share, coalesce(b.r, 0) / tb.t AS test_share,
       coalesce(b.r, 0) / tb.t - coalesce(a.r, 0) / ta.t AS shift
FROM k LEFT JOIN a USING (feature, value) LEFT JOIN b USING (feature, value)
     LEFT JOIN ta ON ta.feature = k.feature LEFT JOIN tb ON tb.feature = k.feature
"""

IP_OVERLAP_SQL = """
WITH s AS (SELECT DISTINCT ip FROM train_clicks WHERE ip IS NOT NULL)
SELECT count(*) AS test_rows,
       count(*) FILTER (WHERE t.ip IN (SELECT ip FROM s)) AS test_rows_seen,
       count(DISTINCT t.ip) AS test_ips,
       count(DISTINCT t.ip) FILTER (WHERE t.ip IN (SELECT ip FROM s)) AS test_ips_seen,
       (count(*) FILTER (WHERE t.ip IN (SELECT ip FROM s)))::DOUBLE / NULLIF(count(*), 0) AS seen_row_share
FROM test_clicks t
"""

ATTRIBUTION_SQL = """
SELECT row_no, CASE WHEN is_attributed = 1 AND attributed_time IS NULL THEN 'label_without_time'
                    WHEN is_attributed = 0 AND attributed_time IS NOT NULL THEN 'time_without_label'
                    WHEN attributed_time < click_time THEN 'download_before_click' END AS problem
FROM train_clicks WHERE problem IS NOT NULL
"""

GROUP_COUNT_SQL = """
SELECT ip, CAST(day(click_time) AS INT) AS day, CAST(hour(click_time) AS INT) AS hour, count(*) AS clicks
FROM train_clicks WHERE ip IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL
"""

RANGE_SLICE_SQL = """
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (ORDER BY row_no) AS r FROM train_clicks)
WHERE r > {skip} AND r <= {skip} + {take}
"""

TAIL_SLICE_SQL = """
SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (ORDER BY row_no) AS r FROM train_clicks)
WHERE r > {skip}
"""

LATE_ROWS_SQL = """
WITH s AS (SELECT row_no, click_time,
                  max(click_time) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      AS newest_seen
           FROM train_clicks)
SELECT row_no, click_time, newest_seen, date_diff('second', click_time, newest_seen) AS lag_seconds
FROM s WHERE click_time IS NOT NULL AND date_diff('second', click_time, newest_seen) > 3600
"""

FEATURE_AUC_SQL = """
WITH f AS (SELECT ip, app, device, os, channel, CAST(hour(click_time) AS INT) AS hour,
                  count(*) OVER (PARTITION BY ip, day(click_time), hour(click_time)) AS clickt_ip,
                  count(*) FILTER (WHERE app IS NOT NULL) OVER (PARTITION BY ip, app) AS clickf_ip,
                  is_attributed
           FROM train_clicks WHERE ip IS NOT NULL AND click_time IS NOT NULL QUALIFY app IS NOT NULL),
     l AS (SELECT feature, CAST(value AS DOUBLE) AS value, is_attributed
           FROM (SELECT is_attributed, CAST(app AS BIGINT) AS app, CAST(device AS BIGINT) AS device,
                        CAST(os AS BIGINT) AS os, CAST(channel AS BIGINT) AS channel, CAST(hour AS BIGINT) AS hour,
                        clickt_ip, clickf_ip FROM f)
           UNPIVOT (value FOR feature IN (app, device, os, channel, hour, clickt_ip, clickf_ip))),
     g AS (SELECT feature, value, count(*) FILTER (WHERE is_attributed = 1) AS p,
                  count(*) FILTER (WHERE is_attributed <> 1) AS n FROM l GROUP BY ALL),
     c AS (SELECT *, sum(n) OVER (PARTITION BY feature ORDER BY value) - n AS below FROM g)
SELECT feature, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p) * sum(n)) END AS auc
FROM c GROUP BY feature
"""

EXPECTED_CONVERSIONS_SQL = """
WITH c AS (SELECT ip, app, is_attributed FROM train_clicks WHERE ip IS NOT NULL AND app IS NOT NULL),
     r AS (SELECT app, avg(is_attributed) AS rate FROM c GROUP BY app)
SELECT ip, count(*) AS clicks, CAST(sum(is_attributed) AS BIGINT) AS conversions, sum(rate) AS expected_conversions
FROM c JOIN r USING (app) GROUP BY ip
"""
