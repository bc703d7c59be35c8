"""Tests that approximate queries stay within their documented error bounds."""

import pytest

from tests.brute_force import roc_auc
from tests.support import run_sql
from wardline.queries import cohorts, scoring


def run_cohort_sql(query: str, folder: str):
    return run_sql(f"WITH {cohorts.COHORT_CTES} {query}", folder).to_pandas()


def test_approx_quantiles_within_rank_error(spark, folder):
    measures = run_cohort_sql("FROM measures WHERE value IS NOT NULL", folder)
    groups = dict(list(measures.groupby(["cohort", "measure"]).value))
    result = cohorts.approx_cohort_quantiles(spark, folder).collect()

    assert len(result) == 4 * len(groups)
    for cohort, measure, percentile, patient_count, estimate in result:
        observed = groups[cohort, measure]
        rank = percentile / 100 * patient_count
        tolerance = 0.001 * patient_count + 1
        assert patient_count == len(observed) and estimate in observed.values
        assert (
            (observed < estimate).sum() + 1 - tolerance
            <= rank
            <= (observed <= estimate).sum() + tolerance
        )


def test_approx_code_reach_within_tolerance(spark, folder):
    exact = run_cohort_sql(
        "SELECT event_id, count(*) AS events, count(DISTINCT patient_id) AS patients "
        "FROM cohort_events WHERE event_id IS NOT NULL GROUP BY ALL",
        folder,
    ).sort_values("event_id")
    result = cohorts.approx_code_reach(spark, folder).toPandas().sort_values("event_id")

    assert result.event_id.tolist() == exact.event_id.tolist()
    assert result.events.tolist() == exact.events.tolist()
    assert result.approx_patients.tolist() == pytest.approx(
        exact.patients.tolist(), rel=0.05
    )


def test_approx_top_codes_within_tolerance(spark, folder):
    exact = run_cohort_sql(
        "SELECT cohort, event_id, events, sum(events) OVER (PARTITION BY cohort, family)::BIGINT "
        "AS total FROM ranked_codes",
        folder,
    )
    merged = exact.merge(
        cohorts.approx_top_codes(spark, folder).toPandas(), how="outer"
    )
    reported = merged.dropna(subset="approx_events")

    assert merged[merged.events >= 0.01 * merged.total].approx_events.notna().all()
    assert (reported.events >= 0.005 * reported.total).all()
    assert (reported.family_events == reported.total).all()
    assert (
        (reported.approx_events - reported.events).abs() <= 0.001 * reported.total
    ).all()


def test_approx_roc_auc_within_tolerance(spark, folder):
    scores = run_sql(f"WITH {scoring.SCORE_CTES} FROM scores", folder).to_pandas()
    groups = dict(list(scores.groupby(["model_id", "sample_set"])))
    result = scoring.approx_roc_auc(spark, folder).collect()

    assert len(result) == len(groups)
    for model_id, sample_set, positives, negatives, estimate in result:
        group = groups[model_id, sample_set]
        assert (positives, negatives) == (group.label.sum(), (group.label == 0).sum())
        if positives and negatives:
            assert estimate == pytest.approx(
                roc_auc(group.probability, group.label), rel=0.005
            )
        else:
            assert estimate is None
