"""Test conversation repair against an exhaustive search of edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
import tracemalloc
from collections import defaultdict
from collections.abc import Iterable

import pytest
from pyspark.sql.functions import expr, lit

from fairtally.llm.conversations import repair_conversations, summarize_repairs
from fairtally.llm.role_edits import START, EditCosts, EditPlanner
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df
from tests.support import to_multiset

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
WHITE_SPACE = " \t\n\v\f\r"


def reference_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(next((fault for fault, failed in checks.items() if failed), None))
        seen.add((role, text))
    return faults


def reference_repair(
    rows: list[tuple], faults: list[str | None], costs: EditCosts
) -> tuple[int, str, tuple[str, ...]]:
    """Find the lowest-cost edit sequence that yields a valid role order, breaking ties lexicographically."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, row_index, lines = heapq.heappop(queue)
        role_initials = "".join(line[0] for line in lines)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (row_index, role_initials[-1:]) in visited
        ):
            continue
        visited.add((row_index, role_initials[-1:]))
        if row_index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, lines
        edits = [
            (costs.insert, "I", 0, (f"{role}:",)) for role in ("user", "assistant")
        ]
        if row_index < len(rows):
            (_, original_role, text), penalty = rows[row_index], costs.truncated * (
                faults[row_index] == "truncated"
            )
            edits.append((costs.delete, "D", 1, ()))
            if faults[row_index] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, (f"{original_role}:{text}",)))
                edits += [
                    (costs.rerole + penalty, "R", 1, (f"{role}:{text}",))
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, n_consumed, new_lines in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    row_index + n_consumed,
                    lines + new_lines,
                ),
            )


def reference_report(rows: Iterable[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Compute the expected repair report for one conversation's ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = reference_faults(rows)
    turns = {turn for turn, _, _ in rows} - {None}
    cost, audit, lines = reference_repair(rows, faults, costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in itertools.pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_reports(rows: list[tuple], costs: EditCosts = EditCosts()):
    conversations = defaultdict(list)
    for conv_id, *message in rows:
        conversations[conv_id].append(message)
    return to_multiset(
        (conv_id, *reference_report(messages, costs))
        for conv_id, messages in conversations.items()
    )


def random_messages(seed: int, lengths: Iterable[int]) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv_id, length in enumerate(lengths):
        for _ in range(length):
            turn = rng.choice([None, *[rng.randrange(2 * length)] * 9])
            role = rng.choices(
                ["user", "assistant", "system", "tool", "User", "", None],
                [9, 9, 4, 1, 1, 1, 1],
            )[0]
            text = f"Line {rng.randrange(3 * length)}{rng.choice(['.', '.', '!', '? \n', '', ','])}"
            rows.append(
                (
                    conv_id or None,
                    turn,
                    role,
                    rng.choice([*[text] * 9, rng.choice(EDGE_CASE_TEXTS)]),
                )
            )
    return rows + rng.sample(rows, len(rows) // 20)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi there!"),
        (1, 4, "assistant", " "),
        (1, 5, "user", "Tell me about"),
    ]
    (repaired,) = repair_conversations(make_df(spark, rows, MESSAGES_SCHEMA)).collect()
    assert repaired.messages == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "assistant", "Hi there!"),
    ]
    assert repaired[4:] == (1, 1, 1, 1, 2, 15, "KKDRDD")


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 1), EditCosts(9, 2, 1, 0)], ids=str
)
def test_random_conversations_match_reference(spark, costs):
    rows = random_messages(1, [1, 2, 3, 4, 5, 7, 9, 12, 30] * 60)
    reports_df = summarize_repairs(
        repair_conversations(make_df(spark, rows, MESSAGES_SCHEMA), costs)
    )
    assert to_multiset(reports_df) == reference_reports(rows, costs)


def test_split_conversations_match_reference(spark):
    rows = random_messages(2, [400, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89] * 3)
    repaired_df = repair_conversations(
        make_df(spark, rows, MESSAGES_SCHEMA), part_bytes=600
    )
    assert to_multiset(summarize_repairs(repaired_df)) == reference_reports(rows)
    assert {row.is_whole for row in repaired_df.collect()} == {True, False}


def test_splits_large_conversation_into_bounded_parts(spark):
    n_messages = 90_000
    role = expr("if(id % 2 = 0, 'user', 'assistant')")
    text = expr("if(id % 6 < 2, 'Same.', id || '.')")
    messages_df = (
        spark.range(n_messages)
        .select(lit(1), "id", role, text)
        .toDF("conv_id", "turn", "role", "text")
    )
    parts = (
        repair_conversations(messages_df, part_bytes=1)
        .select("audit", "duplicate", "cost")
        .collect()
    )
    assert max(len(parts), *(len(part.audit) for part in parts)) < 2 * n_messages**0.5
    n_duplicates = n_messages // 3 - 2
    assert (
        sum(part.duplicate for part in parts),
        sum(part.cost for part in parts),
    ) == (n_duplicates, 4 * n_duplicates)


def test_planner_walk_has_bounded_peak_memory():
    script = "".join(random.Random(1).choices("uaUAso-", k=20_000))
    planner = EditPlanner(EditCosts())
    tracemalloc.start()
    n_edits = sum(1 for _ in planner.walk(script, START))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_edits >= len(script) and peak_bytes < 8 * len(script)


def test_handles_long_texts_extreme_turns_extra_columns_and_empty_input(spark):
    rows = [
        (1, 2**62, "user", "word " * 1_500_000 + "end."),
        (1, 0, "assistant", "Yes."),
        (None, None, None, None),
    ]
    extra_columns = dict.fromkeys(
        ("key", "part", "fault", "total", "audit", "salt"), lit("mine")
    )
    messages_df = make_df(spark, rows, MESSAGES_SCHEMA).withColumns(extra_columns)
    assert to_multiset(
        summarize_repairs(repair_conversations(messages_df))
    ) == reference_reports(rows)
    assert summarize_repairs(repair_conversations(messages_df.limit(0))).collect() == []
    gap_overflow_df = make_df(
        spark,
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hi.")],
        MESSAGES_SCHEMA,
    )
    assert repair_conversations(gap_overflow_df).select("gaps", "audit").collect() == [
        (None, "KK")
    ]
