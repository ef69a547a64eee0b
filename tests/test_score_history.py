"""Test that merging daily scores detects changes without shuffling the stored name columns."""

from datetime import date

from fairtally.jobs.score_history import DAILY_SCORES, merge_daily_scores
from fairtally.sources.store import open_store


def test_merge_excludes_names_from_change_detection(spark, tmp_path):
    def create_scores(*rows):
        records = [
            (date(2019, 12, 16), manager_id, 1, "bank", None, name, float(n), n, 0, 0)
            for manager_id, name, n in rows
        ]
        return spark.createDataFrame(records, DAILY_SCORES.schema)

    store = open_store(spark, str(tmp_path), "score_history")
    assert merge_daily_scores(store, create_scores()).isEmpty()
    merge_daily_scores(
        store, create_scores((1, "a", 1), (2, "b", 1), (3, "c", 1), (4, None, 1))
    )
    corrected = create_scores(
        (1, "renamed", 1), (2, "b", 2), (2, "twin", 2), (4, None, 1), (5, "e", 1)
    )
    changes = merge_daily_scores(store, corrected)
    actual = sorted(
        (row.manager_id, row.change, row.points) for row in changes.collect()
    )
    assert actual == [
        (1, "same", 1),
        (2, "update", 2),
        (3, "delete", None),
        (4, "same", 1),
        (5, "insert", 1),
    ]
    assert "manager_name" not in changes._jdf.queryExecution().sparkPlan().toString()
    assert (
        DAILY_SCORES.read(store).filter("manager_id = 1").first().manager_name
        == "renamed"
    )
