"""Reference SQL (DuckDB dialect) for the blending reports."""

ALIGN_SQL = """
SELECT click_id,
       count(*) FILTER (WHERE model = 'gbt_fast') AS rows_gbt_fast,
       count(*) FILTER (WHERE model = 'gbt_slow') AS rows_gbt_slow,
       CASE WHEN count(*) FILTER (WHERE model = 'gbt_fast') = 1
            THEN max(is_attributed) FILTER (WHERE model = 'gbt_fast') END AS score_gbt_fast,
       CASE WHEN count(*) FILTER (WHERE model = 'gbt_slow') = 1
            THEN max(is_attributed) FILTER (WHERE model = 'gbt_slow') END AS score_gbt_slow
FROM model_scores WHERE model IN (SELECT model FROM blend_weights) GROUP BY click_id
"""

AUDIT_SQL = """
WITH ids AS (SELECT DISTINCT click_id FROM model_scores WHERE model IN (SELECT model FROM blend_weights)),
     per AS (SELECT ids.click_id,
                    count(x.click_id) FILTER (WHERE x.model = 'gbt_fast') AS n_fast,
                    max(x.is_attributed) FILTER (WHERE x.model = 'gbt_fast') AS s_fast,
                    count(x.click_id) FILTER (WHERE x.model = 'gbt_slow') AS n_slow,
                    max(x.is_attributed) FILTER (WHERE x.model = 'gbt_slow') AS s_slow
             FROM ids LEFT JOIN model_scores x USING (click_id) GROUP BY ids.click_id),
     long AS (SELECT 'gbt_fast' AS model, click_id, n_fast AS row_count, s_fast AS score FROM per
              UNION ALL SELECT 'gbt_slow', click_id, n_slow, s_slow FROM per)
SELECT model, click_id, row_count,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count >= 2 THEN 'repeated' ELSE 'null_score' END AS problem
FROM long WHERE row_count <> 1 OR score IS NULL
"""

BLEND_SQL = """
WITH a AS (SELECT s.click_id, s.model, count(*) AS n, max(s.is_attributed) AS score, any_value(w.weight) AS w
           FROM model_scores s JOIN blend_weights w USING (model) GROUP BY s.click_id, s.model)
SELECT click_id, CASE WHEN count(score) = count(*) THEN sum(score * w) END AS is_attributed
FROM a GROUP BY click_id
HAVING count(*) = (SELECT count(*) FROM blend_weights) AND bool_and(n = 1)
"""

BLEND_RANKS_SQL = """
WITH a AS (SELECT s.click_id, s.model, count(*) AS n, max(s.is_attributed) AS score, any_value(w.weight) AS w
           FROM model_scores s JOIN blend_weights w USING (model) GROUP BY s.click_id, s.model),
     ids AS (SELECT click_id, count(*) FILTER (WHERE NOT isnan(score)) = count(*) AS usable FROM a GROUP BY click_id
             HAVING count(*) = (SELECT count(*) FROM blend_weights) AND bool_and(n = 1)),
     r AS (SELECT click_id, w * (rank() OVER (PARTITION BY model ORDER BY score)
                                 + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0)
                              / count(*) OVER (PARTITION BY model) AS part
           FROM a JOIN ids USING (click_id) WHERE usable)
SELECT click_id, sum(part) AS is_attributed FROM ids LEFT JOIN r USING (click_id) GROUP BY click_id
"""

WRITE_SCORES_SQL = """
SELECT click_id, is_attributed FROM model_scores WHERE model = 'gbt_fast'
"""
