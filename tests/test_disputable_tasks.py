"""Test that returning customers are reconciled only where the audit and scoring results can differ."""

from datetime import timedelta

from fairtally.analysis.reconciliation import _find_mismatch_candidates
from fairtally.config import WEEKLY
from fairtally.sources.warehouse import ParquetFolder
from tests.campaign import VALID_TABLES, MONDAY, applicant, surveyed


def test_returning_customers_are_mismatch_candidates_only_with_shared_contacts_or_anomalous_tasks(
    spark, folder_of
):
    # Synthetic customers: 1 has no anomalies, 2 and 3 share a phone number, as do 4 and 5, and 5 has no ID card.
    contacts = [
        ("a", "A"),
        ("b", "B"),
        ("b", "C"),
        ("d", "D"),
        ("d", None),
        ("f", "F"),
        ("g", "G"),
        ("h", "H"),
    ]
    applicants = [
        applicant(row_id, mobile=mobile, id_card=card)
        for row_id, (mobile, card) in enumerate(contacts, 1)
    ]
    earlier_tasks = [
        surveyed(10 + row_id, MONDAY - timedelta(days=3), customer_id=row_id)
        for row_id in range(1, 9)
    ]
    later_tasks = [
        *map(surveyed, range(1, 6)),
        *[surveyed(6)] * 2,
        surveyed(7, research_over_time=MONDAY - timedelta(days=200)),
        surveyed(8) | {"id": None},
    ]
    folder = folder_of(
        **VALID_TABLES
        | {"applicants": applicants, "loan_tasks": earlier_tasks + later_tasks}
    )
    candidates_df = _find_mismatch_candidates(ParquetFolder(spark, folder), WEEKLY)
    assert {row.task_id for row in candidates_df.collect()} == {
        *range(2, 8),
        *range(12, 19),
        None,
    }
    assert candidates_df.count() == 15
