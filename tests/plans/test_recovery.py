"""Test that results are unchanged when shuffle output is lost mid-query, as happens on executor failure."""

import pytest

from stardelta.plans import evaluation, maintenance, recommendations
from stardelta.plans.registry import get_query_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.failures import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [
        recommendations.recommendation_exposure,
        evaluation.holdout_rmse,
        maintenance.deviation_matrix_append,
    ],
)
def test_stage_retry_after_shuffle_loss_returns_same_result(
    tight_spark, odd_tables, query
):
    with losing_shuffle_output(tight_spark) as stage_ids:
        result = query(tight_spark, odd_tables).toArrow()
    tracker = tight_spark.sparkContext.statusTracker()
    assert any(
        tracker.getStageInfo(stage_id).currentAttemptId > 0 for stage_id in stage_ids
    )
    assert_same_rows(result, run_sql(odd_tables, get_query_sql(query)))
