"""Test model accuracy on holdout data and compare approximate aggregates with exact results."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from fairtally.analysis.estimates import (
    approx_prospect_reach,
    approx_survey_duration_quantiles,
)
from fairtally.analysis.outliers import manager_gaming_outliers
from fairtally.definitions import build_standalone_sql
from fairtally.models.amounts import credit_amount_model
from fairtally.models.declines import survey_decline_model
from fairtally.models.segments import manager_filing_segments
from fairtally.sources.warehouse import ParquetFolder
from tests.campaign import (
    VALID_TABLES,
    MONDAY,
    applicant,
    filing,
    make_manager,
    surveyed,
)
from tests.support import index_by_key, run_sql, values

EARLIER = datetime(2019, 10, 1)


@pytest.fixture(scope="module", autouse=True)
def after_an_observation(spark) -> None:
    """Run an Observation first: audits and scoring always use one, and the models must work in the same session."""
    spark.range(1).observe(Observation(), count("*")).collect()


@pytest.fixture(params=["large", "messy", "empty"])
def tables(request, data_dir, messy, empty) -> str:
    return {"large": str(data_dir / "sf0.1"), "messy": messy, "empty": empty}[
        request.param
    ]


def with_loan_task_columns(spark, folder: str, **columns):
    warehouse = ParquetFolder(spark, folder)
    return warehouse.replacing(loan_tasks=warehouse["loan_tasks"].withColumns(columns))


def test_decline_model_is_accurate_without_label_leakage(spark, sample):
    predictions = survey_decline_model(spark, sample).toPandas()
    declined, accepted = (
        predictions.p_declined[predictions.declined == label].to_numpy()
        for label in (True, False)
    )
    assert (declined[:, None] > accepted).mean() >= 0.68
    assert predictions.p_declined.mean() == pytest.approx(
        predictions.declined.mean(), abs=0.06
    )

    flipped_status = expr(
        "if(research_over_time >= '2019-12-16', 9 - research_status, research_status)"
    )
    rerun_df = survey_decline_model(
        spark, with_loan_task_columns(spark, sample, research_status=flipped_status)
    )
    assert index_by_key(rerun_df, "task_id", "p_declined") == pytest.approx(
        predictions.set_index("task_id").p_declined.to_dict()
    )


@pytest.mark.parametrize(
    ("statuses", "expected"), [([], 0.5), ([4, 4], 0.0), ([5], 1.0)]
)
def test_decline_model_falls_back_to_base_rate_without_both_classes(
    spark, folder_of, statuses, expected
):
    history = [
        surveyed(task_id, EARLIER, research_status=status)
        for task_id, status in enumerate(statuses, 2)
    ]
    predictions = survey_decline_model(
        spark, folder_of(loan_tasks=[surveyed(1), *history])
    )
    assert index_by_key(predictions, "task_id", "p_declined") == {1: expected}


def test_amount_model_beats_baseline_without_label_leakage(spark, sample):
    predictions = credit_amount_model(spark, sample).toPandas()
    history_clause = "FROM loan_tasks WHERE m_state = 5 AND rec_amount > 0 AND loan_apply_time < '2019-12-16'"
    _, [(baseline,)] = run_sql(sample, f"SELECT avg(ln(rec_amount)) {history_clause}")
    actual = np.log(predictions.rec_amount)
    assert math.dist(np.log(predictions.expected_amount), actual) <= 0.7 * math.hypot(
        *(actual - baseline)
    )

    inflated_amount = expr(
        "if(loan_apply_time >= '2019-12-16', rec_amount * 9, rec_amount)"
    )
    rerun_df = credit_amount_model(
        spark, with_loan_task_columns(spark, sample, rec_amount=inflated_amount)
    )
    expected = predictions.set_index("task_id").expected_amount.to_dict()
    assert index_by_key(rerun_df, "task_id", "expected_amount") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [([], None), ([0.0, math.nan, math.inf], None), ([500.0] * 2, 500.0)],
)
def test_amount_model_handles_empty_invalid_or_constant_training_data(
    spark, folder_of, amounts, expected
):
    history = [
        surveyed(task_id, EARLIER, rec_amount=amount)
        for task_id, amount in enumerate(amounts, 2)
    ]
    predictions = credit_amount_model(
        spark, folder_of(loan_tasks=[surveyed(1, rec_amount=9.0), *history])
    )
    assert index_by_key(predictions, "task_id", "expected_amount") == pytest.approx(
        {1: expected}
    )


def test_models_handle_null_unseen_and_extreme_inputs(spark, folder_of):
    amounts = [None, 0.0, -1.0, math.nan, math.inf, 1e-300, 1e300, 20.0]
    tasks = [
        surveyed(
            first_id + i,
            ts,
            rec_amount=amount,
            research_status=4 + i % 2,
            bank_id=bank,
            qrcode=bank,
        )
        for first_id, ts, bank in (
            (0, EARLIER, None),
            (10, MONDAY, None),
            (20, MONDAY, 404),
        )
        for i, amount in enumerate(amounts)
    ]
    folder = folder_of(loan_tasks=tasks)
    probabilities = values(survey_decline_model(spark, folder), "p_declined")
    assert [0 <= probability <= 1 for probability in probabilities] == [True] * 16
    predicted_amounts = values(credit_amount_model(spark, folder), "expected_amount")
    assert [0 < amount < math.inf for amount in predicted_amounts] == [True] * 6


def test_segments_are_compact_and_ordered_by_violation_rate(spark, sample):
    creators = manager_filing_segments(spark, sample).toPandas().set_index("c_user")
    features = creators.drop(columns="segment")
    _, exact_rows = run_sql(
        sample,
        build_standalone_sql(
            """-- uses: filing_rule_flags
            SELECT c_user, avg((NOT is_first)::INT), avg((spacing_ok IS FALSE)::INT), avg(season_rejected::INT),
                   avg((NOT address_ok)::INT)
            FROM filing_rule_flags WHERE c_user IS NOT NULL GROUP BY c_user HAVING count(*) >= 10 ORDER BY c_user"""
        ),
    )
    np.testing.assert_allclose(features.sort_index(), [row[1:] for row in exact_rows])

    centroids = features.groupby(creators.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.sum(axis=1).sort_values().index) == [0, 1, 2]
    assert (distances.argmin(axis=1) == creators.segment).mean() >= 0.98
    assert (
        distances.min(axis=1).sum()
        <= 0.7 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("bad_seasons", [[], [3, 3], [0, 0, 9], [0] * 20 + [1, 10]])
def test_each_distinct_profile_gets_own_segment_when_few_exist(
    spark, folder_of, bad_seasons
):
    filings = [
        filing(
            creator * 10 + i, c_user=str(creator), extentive45="0" if i < n_bad else "3"
        )
        for creator, n_bad in enumerate(bad_seasons)
        for i in range(10)
    ]
    segments = index_by_key(
        manager_filing_segments(spark, folder_of(filings=filings)), "c_user", "segment"
    )
    assert segments == {
        str(creator): sorted(set(bad_seasons)).index(n_bad)
        for creator, n_bad in enumerate(bad_seasons)
    }


def test_outliers_flag_gaming_managers_but_not_high_volume_manager(spark, folder_of):
    rng, filings, tasks = random.Random(1), [], []
    paced_filer_id = 1
    brief_surveyor_id = 2
    address_reuser_id = 3
    high_volume_id = 4
    for manager_id in range(1, 31):
        offset = 0
        for i in range(400 if manager_id == high_volume_id else 64):
            offset += (
                rng.randint(181, 210)
                if manager_id == paced_filer_id
                else rng.randint(181, 900 if manager_id == high_volume_id else 1_500)
            )
            address = str(i // (8 if manager_id == address_reuser_id else 2))
            filings.append(
                filing(
                    len(filings), offset, c_user=str(manager_id), real_address=address
                )
            )
        for _ in range(20):
            seconds = (
                rng.randint(301, 330)
                if manager_id == brief_surveyor_id
                else rng.randint(301, 2_000)
            )
            tasks.append(
                surveyed(
                    len(tasks),
                    MONDAY + timedelta(days=1),
                    seconds,
                    a_user_id=manager_id,
                )
            )
    overrides = {
        "managers": [make_manager(manager_id) for manager_id in range(1, 31)],
        "applicants": [applicant(task["id"]) for task in tasks],
        "survey_answers": [{"r_id": 1, "research_id": task["id"]} for task in tasks],
    }
    ranked_df = manager_gaming_outliers(
        spark, folder_of(**VALID_TABLES | overrides, filings=filings, loan_tasks=tasks)
    )
    top_signals = index_by_key(
        ranked_df.where("suspicion_rank <= 3"), "manager_id", "main_signal"
    )
    assert top_signals == {
        paced_filer_id: "paced_filings",
        brief_surveyor_id: "brief_surveys",
        address_reuser_id: "maxed_addresses",
    }
    assert max(values(ranked_df.where("suspicion_rank > 3"), "suspicion")) < 4
    assert ranked_df.count() == 30


def test_outliers_are_ranked_by_descending_suspicion(spark, tables):
    outliers = manager_gaming_outliers(spark, tables).toPandas()
    assert outliers.manager_id.is_unique
    assert (outliers.suspicion >= 0).all()
    assert (
        outliers.suspicion_rank
        == outliers.suspicion.rank(method="min", ascending=False)
    ).all()


def test_approx_reach_is_within_five_percent(spark, tables):
    query = """-- uses: scorable_filings
        WITH filed AS (SELECT bank_id, date_trunc('week', created_at)::DATE + 6 AS week, phone FROM scorable_filings)
        SELECT bank_id, week, count(*), count(DISTINCT phone),
               (SELECT count(DISTINCT phone) FROM filed e WHERE e.bank_id = f.bank_id AND e.week <= f.week)
        FROM filed f WHERE bank_id IS NOT NULL GROUP BY bank_id, week"""
    _, exact_rows = run_sql(tables, build_standalone_sql(query))
    for estimate, exact in zip(
        sorted(approx_prospect_reach(spark, tables).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_duration_percentiles_are_within_one_percent_rank_error(spark, tables):
    query = "-- uses: rated_surveys\nSELECT bank_id, list(duration_seconds) FROM rated_surveys GROUP BY bank_id"
    _, exact_rows = run_sql(tables, build_standalone_sql(query))
    estimates = sorted(approx_survey_duration_quantiles(spark, tables).collect())
    for row, (bank_id, durations) in zip(estimates, sorted(exact_rows), strict=True):
        durations = np.array(durations)
        assert row[:3] == (bank_id, len(durations), (durations <= 300).sum())
        for estimate, quantile in zip(
            row[3:], (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert estimate in durations
            assert (durations < estimate).mean() <= quantile + 0.01
            assert (durations <= estimate).mean() >= quantile - 0.01
