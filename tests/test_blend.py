import pytest
from clickscope.plans import blending, blending_sql
from conftest import same_rows

SCORES = "model string, click_id long, is_attributed double"


@pytest.mark.parametrize("job,sql", [
    (blending.align_job, blending_sql.ALIGN_SQL),
    (blending.audit_job, blending_sql.AUDIT_SQL),
    (blending.blend_job, blending_sql.BLEND_SQL),
    (blending.blend_ranks_job, blending_sql.BLEND_RANKS_SQL),
    (blending.write_scores_job, blending_sql.WRITE_SCORES_SQL),
])
def test_blending_matches_sql(spark, sf01, duck, job, sql):
    same_rows(job(spark, sf01), duck, sql)
