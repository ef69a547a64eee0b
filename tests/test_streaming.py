"""Compare streaming jobs with their batch equivalents under out-of-order input and injected crashes.

All people and phone numbers are synthetic.
"""

import random
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    session_window,
    sort_array,
    struct,
    trunc,
    try_element_at,
)

from fairtally.analysis.filing_patterns import first_filing_per_phone
from fairtally.config import WEEKLY, ConfigError
from fairtally.plans.applications import application_cooldown, applications
from fairtally.plans.completion import compute_finish_rates
from fairtally.plans.filings import get_scorable_filings
from fairtally.plans.milestones import get_milestone_codes
from fairtally.plans.scores import compute_daily_scores
from fairtally.plans.tasks import with_manager_attribution, get_eligible_tasks
from fairtally.sources.store import Store
from fairtally.sources.warehouse import ParquetFolder, Warehouse, read_stream
from fairtally.streaming import LIVE_JOBS
from fairtally.streaming.live import LiveJob
from tests.campaign import VALID_TABLES, filing, question, surveyed, make_task
from tests.messy import generate_messy_tables
from tests.support import to_multiset, index_by_key, write_table

BATCH_ROWS = 10_000


class Feed:
    """Writes rows to a streaming job's input directories. Each run creates a new job to simulate a restart."""

    def __init__(
        self, warehouse: Warehouse, name: str, base_dir: Path, **options
    ) -> None:
        self.make_job = partial(LIVE_JOBS[name], **options)
        self.tables = LIVE_JOBS[name].follows
        self.warehouse = warehouse
        self.folder = base_dir
        self.store = str(base_dir / "store")
        for table in self.tables:
            (base_dir / table).mkdir()

    def deliver(self, **tables: list[dict]) -> "Feed":
        for table, rows in tables.items():
            input_dir = self.folder / table
            staging_path = self.folder / "next.parquet"
            write_table(staging_path, table, rows)
            staging_path.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")
        return self

    def job(self) -> LiveJob:
        streams = {
            table: read_stream(self.warehouse.spark, table, str(self.folder / table), 1)
            for table in self.tables
        }
        return self.make_job(self.warehouse.replacing(**streams))

    def run(self) -> DataFrame:
        return self.job().catch_up(self.store)


def task_intake(warehouse):
    tasks = with_manager_attribution(get_eligible_tasks(warehouse, WEEKLY), warehouse)
    return tasks.groupBy(
        "bank_id",
        col("applied_at").cast("date"),
        expr("if(qr_id IS NULL, 'APP', '二维码')"),
    ).agg(F.count("*"), F.count("*") - F.count("manager_id"), F.sum("rec_amount"))


def cooldown_verdicts(warehouse):
    flagged = application_cooldown(WEEKLY).flag(
        applications(warehouse, WEEKLY), {"phone": ["bank_id", "mobile"]}
    )
    return flagged.select(
        "task_id",
        "bank_id",
        col("applied_at").cast("date"),
        "phone_kept",
        "phone_gap_days",
    )


def qr_progress(warehouse):
    tasks = with_manager_attribution(
        get_eligible_tasks(warehouse, WEEKLY), warehouse
    ).filter("manager_id IS NOT NULL AND applied_at >= '2019-09-20'")
    scans = tasks.join(
        get_milestone_codes(warehouse, WEEKLY).select("qr_id", "target"), "qr_id"
    )
    milestone_scan = try_element_at(
        sort_array(collect_list(struct("applied_at", "task_id"))), col("target")
    )
    by_month = scans.groupBy(
        "qr_id", trunc(col("applied_at").cast("date"), "month"), "manager_id", "target"
    )
    return by_month.agg(
        F.count("*"), milestone_scan["task_id"], milestone_scan["applied_at"]
    )


def first_filing_register(warehouse):
    first_filings = first_filing_per_phone(warehouse.spark, warehouse)
    return first_filings.select(
        "phone", "filing_id", "c_user", "created_at", col("n_filings") - 1
    )


def burst_alerts(warehouse):
    filings = get_scorable_filings(warehouse, WEEKLY).dropna(subset="c_user")
    sessions = filings.groupBy("c_user", session_window("created_at", "180 seconds"))
    return (
        sessions.agg(F.min("created_at"), F.max("created_at"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("session_window")
    )


def address_cap_counts(warehouse):
    filings = get_scorable_filings(warehouse, WEEKLY).dropna(subset="c_user")
    usage_df = filings.withColumn(
        "uses", F.count("address").over(Window.partitionBy("c_user", "address"))
    )
    counts = [
        expr(f"count_if(uses {condition})")
        for condition in ("BETWEEN 1 AND 8", "> 8", "= 0")
    ]
    return usage_df.groupBy("c_user", col("created_at").cast("date")).agg(*counts)


def survey_progress(warehouse):
    return (
        compute_finish_rates(warehouse, WEEKLY)
        .filter("n_answered > 0")
        .withColumn("ok", col("finish_rate") > 0.95)
    )


def live_leaderboard(warehouse):
    by_manager = compute_daily_scores(warehouse, WEEKLY, WEEKLY.since_start).groupBy(
        "manager_id", "bank_id"
    )
    rank = F.rank().over(Window.orderBy(F.sum("points").desc()))
    return by_manager.agg(
        F.sum("points"), rank, F.sum("filings"), F.sum("applications"), F.sum("surveys")
    )


BATCH_VERSIONS = {
    batch_query.__name__: batch_query
    for batch_query in (
        task_intake,
        cooldown_verdicts,
        qr_progress,
        first_filing_register,
        burst_alerts,
        address_cap_counts,
        survey_progress,
        live_leaderboard,
    )
}


def inject_crash_before_commit(job: LiveJob) -> LiveJob:
    def apply_then_crash(transaction, batch):
        type(job).apply(job, transaction, batch)
        raise RuntimeError("power cut")

    job.apply = apply_then_crash
    return job


def run_jobs_concurrently(
    request, tmp_path_factory, run_job: Callable[[str, Path], object]
) -> Iterator[dict[str, Future]]:
    """Submit the jobs needed by the selected tests that use this fixture, and yield their futures by job name."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        job_names = [item.callspec.params["name"] for item in reversed(dependent_tests)]
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.fixture(scope="module")
def replays(request, spark, messy, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Replay the messy tables through the selected jobs."""
    tables = generate_messy_tables(seed=1)
    warehouse = ParquetFolder(spark, messy)

    def replay(name: str, base_dir: Path):
        job_feed = Feed(warehouse, name, base_dir)
        rng = random.Random(name)
        shuffled = {
            table: rng.sample(tables[table], len(tables[table]))
            for table in job_feed.tables
        }
        first, second, third = (
            {table: rows[start::3] for table, rows in shuffled.items()}
            for start in range(3)
        )
        job_feed.deliver(**first).run()
        with pytest.raises(Exception, match="power cut"):
            inject_crash_before_commit(job_feed.deliver(**second).job()).catch_up(
                job_feed.store
            )
        # Keep the last batch small to check that keys absent from a batch are preserved.
        job_feed.deliver(**{table: rows[12:] for table, rows in third.items()}).run()
        result = job_feed.deliver(
            **{table: rows[:12] for table, rows in third.items()}
        ).run()
        return to_multiset(result), to_multiset(BATCH_VERSIONS[name](warehouse))

    yield from run_jobs_concurrently(request, tmp_path_factory, replay)


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_result_is_independent_of_order_batching_and_restarts(replays, name):
    actual, expected = replays[name].result()
    assert actual == expected
    assert actual


@pytest.fixture
def feed(spark, folder_of, tmp_path):
    return lambda name, **tables: Feed(
        ParquetFolder(spark, folder_of(**VALID_TABLES | tables)), name, tmp_path
    )


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_empty_input_returns_empty_result(feed, name):
    assert feed(name).run().isEmpty()


@pytest.mark.parametrize(
    ("name", "count", "expected"),
    [("first_filing_register", "n_repeats", 2), ("burst_alerts", "n_filings", 3)],
)
def test_committed_but_unacknowledged_batch_is_applied_exactly_once(
    feed, monkeypatch, name, count, expected
):
    job_feed = feed(name)
    original_commit = Store._commit
    duplicates = [filing(number, 0, mobile_phone="10000000000") for number in range(3)]

    def commit_then_crash(*args):
        original_commit(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Store, "_commit", commit_then_crash)
        job_feed.deliver(filings=duplicates[:2]).run()
    assert [
        row[count] for row in job_feed.deliver(filings=duplicates[2:]).run().collect()
    ] == [expected]


@pytest.fixture(scope="module")
def late_batches(
    request, spark, data_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run each job on two batches sampled across the campaign, with stored output unreadable during the second."""
    source_dir = data_dir / "sf0.1"
    warehouse = ParquetFolder(spark, source_dir)

    def run_job(name: str, base_dir: Path):
        job_feed = Feed(warehouse, name, base_dir)
        store_dir = base_dir / "store"
        for table in job_feed.tables:
            rows = pq.read_table(source_dir / f"{table}.parquet")
            rows = rows.take(random.Random(1).sample(range(len(rows)), 2 * BATCH_ROWS))
            for batch_id in range(2):
                pq.write_table(
                    rows.slice(batch_id * BATCH_ROWS, BATCH_ROWS),
                    base_dir / table / f"{batch_id}.parquet",
                )
        job = job_feed.job()

        def apply_with_corrupted_store(transaction, batch):
            backups = {path: path.read_bytes() for path in store_dir.rglob("*.parquet")}
            for path in backups:
                path.write_bytes(b"spoilt for the test")
            type(job).apply(job, transaction, batch)
            for path, content in backups.items():
                path.write_bytes(content)

        job.apply = apply_with_corrupted_store
        (query := job.start(job_feed.store, availableNow=True)).awaitTermination()
        ingested = warehouse.replacing(
            **{
                table: spark.read.parquet(str(base_dir / table))
                for table in job_feed.tables
            }
        )
        return (
            query.recentProgress[1],
            to_multiset(job.result(Store(spark, store_dir))),
            to_multiset(BATCH_VERSIONS[name](ingested)),
        )

    yield from run_jobs_concurrently(request, tmp_path_factory, run_job)


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_large_late_batch_does_not_read_stored_tables(late_batches, name):
    progress, actual, expected = late_batches[name].result()
    assert actual == expected
    # Few tasks originate from a channel or referral QR code.
    min_updated_keys = 500 if name == "qr_progress" else 5_000
    assert (
        max(operator.numRowsUpdated for operator in progress.stateOperators)
        > min_updated_keys
    )


@pytest.fixture(scope="module")
def unbroadcast(request, spark, messy, tmp_path_factory) -> Iterator[dict[str, Future]]:
    tables = generate_messy_tables(seed=1)
    warehouse = ParquetFolder(spark, messy)

    def run_job(name: str, base_dir: Path):
        job_feed = Feed(warehouse, name, base_dir, max_broadcast_bytes=0)
        for start in range(2):
            job_feed.deliver(
                **{table: tables[table][start::2] for table in job_feed.tables}
            )
        return to_multiset(job_feed.run()), to_multiset(BATCH_VERSIONS[name](warehouse))

    yield from run_jobs_concurrently(request, tmp_path_factory, run_job)


@pytest.mark.parametrize(
    "name", ["cooldown_verdicts", "survey_progress", "live_leaderboard"]
)
def test_state_store_lookups_match_batch_result(unbroadcast, name):
    actual, expected = unbroadcast[name].result()
    assert actual == expected


def test_first_filing_register_uses_rocksdb_state_store(feed):
    job_feed = feed("first_filing_register").deliver(filings=[filing(1)])
    job_feed.run()
    assert (
        "RocksDBStateStoreProvider"
        in Path(job_feed.store, "_stream", "offsets", "0").read_text()
    )


def test_job_requires_streaming_sources(spark, empty):
    with pytest.raises(ValueError, match="needs a stream of loan_tasks and filings"):
        LIVE_JOBS["live_leaderboard"](ParquetFolder(spark, empty))


def test_running_job_ingests_new_files_and_allows_concurrent_reads(spark, feed):
    job_feed = feed("task_intake")
    job = job_feed.job()
    query = job.start(job_feed.store)
    try:
        for number in (1, 2):
            job_feed.deliver(loan_tasks=[make_task(number)])
            query.processAllAvailable()
            assert [
                row.n_tasks
                for row in job.result(Store(spark, job_feed.store)).collect()
            ] == [number]
    finally:
        query.stop()


def test_rejects_store_ahead_of_stream_checkpoint(spark, feed):
    job_feed = feed("burst_alerts").deliver(filings=[filing(1)])
    with Store(spark, job_feed.store).transaction() as transaction:
        transaction.progress["batch"] = 5
    with pytest.raises(Exception, match="holds batch 5, but its stream is at batch 0"):
        job_feed.run()


def test_rejects_restart_with_changed_config(feed):
    job_feed = feed("first_filing_register").deliver(filings=[filing(1)])
    job_feed.run()
    job_feed.make_job = partial(
        job_feed.make_job, config=replace(WEEKLY, filing_source="1")
    )
    with pytest.raises(ConfigError, match="other rules"):
        job_feed.run()


def test_late_application_flips_cooldown_flags_in_both_directions(feed):
    job_feed = feed("cooldown_verdicts")
    earliest, middle, latest = (
        make_task(month, datetime(2019 + month // 12, month % 12 + 1, 5), customer_id=1)
        for month in (9, 11, 13)
    )
    assert index_by_key(
        job_feed.deliver(loan_tasks=[middle, latest]).run(), "task_id", "kept"
    ) == {11: True, 13: False}
    assert index_by_key(
        job_feed.deliver(loan_tasks=[earliest]).run(), "task_id", "kept"
    ) == {9: True, 11: False, 13: True}


def test_late_filing_merges_two_bursts(feed):
    job_feed = feed("burst_alerts")
    assert (
        job_feed.deliver(
            filings=[filing(second, second) for second in (0, 100, 460, 500)]
        )
        .run()
        .count()
        == 2
    )
    assert [
        row.n_filings
        for row in job_feed.deliver(filings=[filing(1, 280)]).run().collect()
    ] == [5]


def test_burst_spans_midnight(feed):
    job_feed = (
        feed("burst_alerts")
        .deliver(filings=[filing(1, 43_150)])
        .deliver(filings=[filing(2, 43_330)])
    )
    assert [
        (row.started_at.day, row.ended_at.day, row.n_filings)
        for row in job_feed.run().collect()
    ] == [(16, 17, 2)]


def test_exceeding_address_cap_updates_earlier_days(feed):
    job_feed = feed("address_cap_counts").deliver(
        filings=[filing(number, real_address="东村") for number in range(8)]
    )
    job_feed.deliver(
        filings=[filing(9, real_address="东村", c_date="2020-01-01 08:00:00")]
    )
    counts = index_by_key(job_feed.run(), "day", "n_passing", "n_over_cap")
    assert counts == {date(2019, 12, 16): (0, 8), date(2020, 1, 1): (0, 1)}


def test_late_rows_revoke_other_managers_credits(feed):
    job_feed = feed(
        "live_leaderboard", survey_questions=[question(1), question(2, version_id=2)]
    )
    job_feed.deliver(
        filings=[filing(2, c_user="2")], loan_tasks=[surveyed(1, user_id=None)]
    )
    assert index_by_key(job_feed.run(), "manager_id", "points", "overall_rank") == {
        1: (4, 1),
        2: (1, 2),
    }
    # An earlier filing becomes the phone's first, and a non-scoring task adds an unanswered question to the survey.
    earlier_filing = filing(1, c_user=None, mobile_phone=filing(2)["mobile_phone"])
    job_feed.deliver(
        filings=[earlier_filing],
        loan_tasks=[surveyed(2, research_apply_id=1, version_id=2, m_state=1)],
    )
    assert job_feed.run().isEmpty()
