"""Test the remaining general-purpose operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairtally.operators.as_of import with_next_event
from fairtally.operators.bursts import drop_bursts, merge_runs, build_partial_runs
from fairtally.operators.components import connected_components
from fairtally.operators.heavy_hitters import heavy_hitters
from fairtally.operators.joins import (
    join_skewed_details,
    join_summary,
    left_join_salting_nulls,
)
from fairtally.operators.nearby import EARTH_RADIUS_METRES, count_nearby
from fairtally.operators.per_key import first_per_key, drop_frequent_keys, nth_per_key
from fairtally.operators.ranking import (
    with_high_cardinality_rank,
    with_ranks,
    with_running_total,
)
from fairtally.sources.files import Folder
from fairtally.workspace import get_shared_folder
from tests.support import (
    to_multiset,
    index_by_key,
    create_dataframe,
    spark_settings,
    values,
)

MIDNIGHT = datetime(2019, 12, 23)
COLUMNS = "id bigint, key string, at timestamp_ntz"
ORDER = ["at", "id"]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_timestamped_rows(
    seed: int, count: int = 900, spread: int = 6_000
) -> list[tuple]:
    rng = random.Random(seed)

    def generate_timestamp() -> datetime | None:
        return (
            None
            if rng.random() < 0.02
            else MIDNIGHT
            + timedelta(seconds=rng.randrange(-spread, spread, 30) + rng.randrange(2))
        )

    keys = [None, "", *map(str, range(38)), *["hot"] * 20]
    return [
        (row_id, rng.choice(keys), generate_timestamp())
        for row_id in rng.sample(range(count), count)
    ]


def timelines(rows: list[tuple]) -> dict[str, list[tuple]]:
    events_by_key = defaultdict(list)
    for row_id, key, ts in rows:
        if key is not None and ts is not None:
            events_by_key[key].append((ts, row_id))
    return {key: sorted(timeline) for key, timeline in events_by_key.items()}


def test_drop_bursts_removes_all_burst_rows_with_inclusive_threshold(spark):
    rows = [
        (offset, "a", MIDNIGHT + timedelta(seconds=offset))
        for offset in (0, 180, 361, 1000, 1100, 1200, 2000)
    ]
    filtered_df = drop_bursts(
        create_dataframe(spark, COLUMNS, [*rows, (1, "b", MIDNIGHT)]),
        ["key"],
        ORDER,
        180,
    )
    assert index_by_key(filtered_df, "id", "nearest_gap_seconds") == {
        361: 181,
        2000: 800,
        1: None,
    }


@pytest.mark.parametrize(
    ("seconds", "spread"), [(0, 6_000), (180, 6_000), (100_000, 3_000_000)]
)
def test_bursts_match_pairwise_comparison(spark, seconds, spread):
    rows = generate_timestamped_rows(seconds, spread=spread)
    df = create_dataframe(spark, COLUMNS, rows).repartition(3)
    expected_gaps, expected_runs = {}, []
    for key, timeline in timelines(rows).items():
        for ts, row_id in timeline:
            nearest_gap = min(
                (
                    abs(ts - other_ts).total_seconds()
                    for other_ts, other_id in timeline
                    if other_id != row_id
                ),
                default=None,
            )
            if nearest_gap is None or nearest_gap > seconds:
                expected_gaps[row_id] = nearest_gap
            if (
                expected_runs
                and expected_runs[-1][0] == key
                and (ts - expected_runs[-1][2]).total_seconds() <= seconds
            ):
                expected_runs[-1] = (
                    key,
                    expected_runs[-1][1],
                    ts,
                    expected_runs[-1][3] + 1,
                )
            else:
                expected_runs.append((key, ts, ts, 1))
    assert (
        index_by_key(
            drop_bursts(df, ["key"], ORDER, seconds), "id", "nearest_gap_seconds"
        )
        == expected_gaps
    )

    def build_runs(events_df):
        return merge_runs(
            build_partial_runs(events_df, ["key"], ["at"], seconds), ["key"], seconds
        )

    split_runs_df = build_runs(df.filter("id < 450")).union(
        build_runs(df.filter("id >= 450"))
    )
    assert (
        to_multiset(build_runs(df))
        == to_multiset(merge_runs(split_runs_df, ["key"], seconds))
        == to_multiset(expected_runs)
    )


def test_first_and_nth_per_key_match_sort_order(spark):
    rows = generate_timestamped_rows(1, count=150)
    df = create_dataframe(spark, COLUMNS, rows).dropna().repartition(3)
    events_by_key = timelines(rows)
    first_df = first_per_key(df, ["key"], ORDER, size=F.count("*"))
    assert index_by_key(first_df, "key", "id", "size") == {
        key: (events[0][1], len(events)) for key, events in events_by_key.items()
    }
    third_df = nth_per_key(df, ["key"], ORDER, 3)
    assert index_by_key(third_df, "key", "id") == {
        key: events[2][1] for key, events in events_by_key.items() if len(events) >= 3
    }


def test_drop_frequent_keys_drops_whole_groups_and_counts_duplicates(spark):
    rows = [("eight",)] * 8 + [("nine",)] * 9 + [("many",)] * 500 + [("",), (None,)]
    filtered_df = drop_frequent_keys(
        create_dataframe(spark, "key string", rows).repartition(4), ["key"], 8
    )
    assert to_multiset(filtered_df) == Counter(
        {("eight", 8): 8, ("", 1): 1, (None, 1): 1}
    )


def test_global_and_partitioned_ranks_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (row_id, rng.choice(["a", "b", None]), rng.choice([0.0, 0.0, 2.5, 7.0, 10.0]))
        for row_id in range(60)
    ]
    ranked_df = with_ranks(
        create_dataframe(spark, "id bigint, bank string, points double", rows),
        "points",
        {"all": [], "own": ["bank"]},
    )
    assert index_by_key(ranked_df, "id", "all", "own") == {
        row_id: (
            1 + sum(other[2] > points for other in rows),
            1 + sum(other[2] > points for other in rows if other[1] == bank),
        )
        for row_id, bank, points in rows
    }


def test_running_totals_accumulate_across_range_partitions(spark):
    rows = generate_timestamped_rows(3)
    df = (
        create_dataframe(spark, COLUMNS, rows)
        .dropna()
        .withColumn("worth", col("id") / 2)
    )
    expected = {}
    for timeline in timelines(rows).values():
        row_ids = [row_id for _, row_id in timeline]
        expected |= dict(
            zip(row_ids, accumulate(row_id / 2 for row_id in row_ids), strict=True)
        )
    with spark_settings(spark, NO_COALESCE_CONF):
        assert (
            index_by_key(
                with_running_total(df, ["key"], ORDER, "worth", "total"), "id", "total"
            )
            == expected
        )


def test_next_event_matches_linear_search(spark):
    events = generate_timestamped_rows(4, spread=400_000)
    events += [(row_id + 1000, key, ts) for row_id, key, ts in events[:200]]
    probes = generate_timestamped_rows(5, count=300, spread=500_000) + [
        (row_id + 1000, key, ts) for row_id, key, ts in events[150:250]
    ]
    events_by_key = timelines(events)
    expected = {
        row_id: next(
            (
                event_id
                for event_ts, event_id in events_by_key.get(key, [])
                if ts is not None and event_ts >= ts
            ),
            None,
        )
        for row_id, key, ts in probes
    }
    joined_df = with_next_event(
        create_dataframe(spark, COLUMNS, probes),
        "at",
        create_dataframe(spark, COLUMNS, events),
        ORDER,
        ["key"],
        "next",
    )
    assert (
        index_by_key(joined_df.withColumn("next", col("next.id")), "id", "next")
        == expected
    )


def compute_expected_components(edges: list[tuple]) -> dict:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("block_edges", [1, 1_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, block_edges):
    rng = random.Random(6)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *[(499, leaf) for leaf in range(400, 499)],
        *[(rng.randrange(-90, -1), rng.randrange(-90, -1)) for _ in range(70)],
        (7_000, 7_000),
    ]
    with spark_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        components_df = connected_components(
            create_dataframe(spark, "a bigint, b bigint", edges * 2).repartition(8),
            block_edges,
        )
    assert index_by_key(components_df, "node", "root") == compute_expected_components(
        edges
    )


def test_long_chain_does_not_inflate_size_estimate_or_leak_temp_files(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    entries_before = [
        name for name in shared_folder.children("") if name.startswith("components-")
    ]
    with spark_settings(spark, NO_COALESCE_CONF):
        components_df = connected_components(
            spark.range(100).selectExpr("id AS a", "id + 1 AS b").repartition(8)
        )
    assert values(components_df, "root") == [0] * 100
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**6
    )
    assert [
        name for name in shared_folder.children("") if name.startswith("components-")
    ] == entries_before


def test_string_nodes_are_ordered_by_code_point(spark):
    edges = [("😀", "ｚ"), ("b", "B"), ("10", "9"), ("9", "")]
    assert index_by_key(
        connected_components(create_dataframe(spark, "a string, b string", edges)),
        "node",
        "root",
    ) == compute_expected_components(edges)


def test_heavy_hitters_are_exact_at_the_threshold(spark):
    rows = [("a", str(i), 1) for i in range(1_901)] + [
        ("a", "on", 20),
        ("a", "under", 19),
        ("a", "", 60),
    ]
    df = create_dataframe(
        spark, "source string, value string, weight bigint", [*rows, ("b", "under", 1)]
    )
    result_df = heavy_hitters(df, "source", "value", "weight", 0.01).select(
        "source", "value", "n", "n_total"
    )
    assert to_multiset(result_df) == to_multiset(
        [("a", "on", 20, 2000), ("a", "", 60, 2000), ("b", "under", 1, 1)]
    )


def test_join_summary_is_null_safe(spark):
    df = create_dataframe(
        spark, "id bigint, key string", [(1, None), (2, None), (3, "")]
    )
    assert index_by_key(
        join_summary(df, df.groupBy("key").count(), ["key"]), "id", "count"
    ) == {1: 2, 2: 2, 3: 1}


def test_join_skewed_details_matches_left_join(spark):
    summary_df = create_dataframe(
        spark, "key string, total bigint", [("a", 2), ("b", 0), (None, 1)]
    )
    details_df = create_dataframe(
        spark, "key string, id bigint", [("a", 1), ("a", 2), ("c", 3), (None, 4)]
    )
    joined_df = join_skewed_details(summary_df, details_df, ["key"]).select(
        "key", "total", "id"
    )
    assert to_multiset(joined_df) == to_multiset(
        summary_df.join(details_df, "key", "left")
    )
    assert values(joined_df, "total") == [0, 1, 2, 2]


def test_high_cardinality_rank_matches_brute_force_across_range_partitions(spark):
    scores = [random.Random(seed).randrange(80) / 7 for seed in range(200)]
    with spark_settings(spark, NO_COALESCE_CONF):
        ranked_df = with_high_cardinality_rank(
            create_dataframe(spark, "id bigint, score double", enumerate(scores)),
            "score",
            "rank",
        )
        ranks = index_by_key(ranked_df, "id", "rank")
    assert ranks == {
        row_id: 1 + sum(other > score for other in scores)
        for row_id, score in enumerate(scores)
    }


def test_salted_null_join_key_never_matches_lookup_row(spark):
    df = create_dataframe(spark, "id bigint, key bigint", [(1, None), (2, 1), (3, 9)])
    joined_df = left_join_salting_nulls(
        df,
        create_dataframe(spark, "key bigint, name string", [(1, "one"), (3, "three")]),
        "key",
        "id",
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, None, None), (2, 1, "one"), (3, 9, None)]
    )


@pytest.mark.parametrize("block_points", [3, 40, 2_000])
def test_nearby_counts_are_exact_at_dense_clusters_pole_and_antimeridian(
    spark, block_points
):
    def haversine_metres(point: tuple, other: tuple) -> float:
        lon, lat, other_lon, other_lat = map(math.radians, (*point[1:3], *other[1:3]))
        lon_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
        )
        return (
            2
            * EARTH_RADIUS_METRES
            * math.asin(math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term))
        )

    rng = random.Random(1)
    locations = [
        *((110 + rng.gauss(0, 2e-4), 30 + rng.gauss(0, 2e-4)) for _ in range(150)),
        *((rng.uniform(-180, 180), 90.0) for _ in range(20)),
        *((rng.uniform(-180, 180), 90 - rng.random() * 3e-4) for _ in range(60)),
        *((rng.choice([-1, 1]) * (180 - rng.random() * 2e-4), 0.0) for _ in range(60)),
    ]
    points = [
        (
            rng.choice("ab"),
            *location,
            rng.choice([None, "", "same", "same", str(rng.randrange(40))]),
        )
        for location in locations * 2
    ]
    df = create_dataframe(
        spark, "key string, longitude double, latitude double, label string", points
    )
    nearby_labels = {
        point[:3]: [
            other[3]
            for other in points
            if other[0] == point[0] and haversine_metres(point, other) <= 20
        ]
        for point in points
    }
    expected = [
        (*centre, len(labels), len(set(labels) - {None}))
        for centre, labels in nearby_labels.items()
    ]
    assert to_multiset(
        count_nearby(df, df, ["key"], "label", 20, block_points)
    ) == to_multiset(expected)
