"""Reference SQL (DuckDB dialect) for the round-log analyses."""

_SERIES = """
WITH d AS (SELECT DISTINCT * FROM round_metrics),
     f AS (SELECT run_id, learning_rate, preset, round, fold, avg(auc) AS auc
           FROM d WHERE dataset = 'valid' GROUP BY ALL),
     s AS (SELECT run_id, learning_rate, preset, round, avg(auc) AS v FROM f {where} GROUP BY ALL),
     m AS (SELECT *, max(v) OVER (PARTITION BY run_id, learning_rate ORDER BY round
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM s),
     b AS (SELECT *, CASE WHEN v IS NOT NULL AND (pm IS NULL OR v > pm) THEN round END AS bh FROM m),
     c AS (SELECT *, max(bh) OVER (PARTITION BY run_id, learning_rate ORDER BY round
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bsf,
                  {patience} AS p FROM b),
     st AS (SELECT run_id, learning_rate, any_value(preset) AS preset,
                   coalesce(min(round) FILTER (WHERE round - bsf >= p), max(round)) AS stop_round
            FROM c GROUP BY run_id, learning_rate),
     best AS (SELECT st.*, c.bsf AS best_round FROM st JOIN c USING (run_id, learning_rate)
              WHERE c.round = st.stop_round)
"""

EARLY_STOPPING_SQL = _SERIES.format(
    where="", patience="CASE WHEN preset = 'slow' THEN 30 ELSE 20 END") + """
SELECT best.run_id, best.learning_rate, best.preset, CAST(best.best_round AS INT) AS best_round,
       s.v AS best_auc, CAST(best.stop_round AS INT) AS stop_round
FROM best LEFT JOIN s ON s.run_id = best.run_id AND s.learning_rate = best.learning_rate
                     AND s.round = best.best_round
"""

LEARNING_RATE_SEARCH_SQL = _SERIES.format(where="WHERE fold IS NOT NULL", patience="20") + """,
     r AS (SELECT best.run_id, best.learning_rate, CAST(best.best_round AS INT) AS best_round, s.v AS best_auc
           FROM best LEFT JOIN s ON s.run_id = best.run_id AND s.learning_rate = best.learning_rate
                                AND s.round = best.best_round)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY best_auc DESC NULLS LAST, learning_rate DESC) = 1
          AS chosen
FROM r
"""

CV_CURVE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM round_metrics WHERE fold IS NOT NULL),
     f AS (SELECT run_id, learning_rate, round, dataset, fold, avg(auc) AS auc FROM d GROUP BY ALL)
SELECT run_id, learning_rate, round, dataset, CAST(count(auc) AS INT) AS folds,
       avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std
FROM f GROUP BY ALL
"""
