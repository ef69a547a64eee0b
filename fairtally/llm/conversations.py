"""Repair chat transcripts so that user and assistant messages alternate after an optional system message.

Spark validates each message and encodes a conversation as a *script* of one letter per message. Only scripts are
sent to Python, where ``role_edits`` finds the minimum-cost edits; Spark then applies them. Message text is shuffled
once for normal-sized conversations.

A conversation too large for one task is split into about sqrt(n) *parts*. Each part is reduced to a transfer cost
matrix, and a backward pass over the matrices gives one checkpoint vector per part. Each part uses its checkpoint to
map entry states to exit states, and a forward pass over those mappings gives its actual entry state. Each part is
then repaired like a short conversation, producing the same edits as a single pass over the full conversation.
"""

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    floor,
    get,
    greatest,
    lag,
    lit,
    octet_length,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    try_subtract,
    upper,
    when,
)
from pyspark.sql.types import StructType

from fairtally.llm.frames import sanitize_text, salted_join
from fairtally.llm.role_edits import (
    OTHER_ROLE,
    START,
    STATES,
    UNUSABLE_MESSAGE,
    EditCosts,
    EditPlanner,
)
from fairtally.operators.joins import join_summary
from fairtally.operators.ranking import with_running_total
from fairtally.workspace import materialize

PART_BYTES = 4 << 20
FAULTS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
# Allowed role transitions, as pairs of role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")
# Estimated size of a message excluding its text; also used as the total size of a part summary.
_ROW_OVERHEAD_BYTES = 256
_SORT_COLUMNS = ("turn", "role", "text")
_PLAN_SCHEMA = "audit string, cost long, picks array<struct<source: int, role: string>>"
_PICK_TYPE = pa.struct({"source": pa.int32(), "role": pa.string()})
_PLAN_TYPE = pa.struct(
    {"audit": pa.string(), "cost": pa.int64(), "picks": pa.list_(_PICK_TYPE)}
)


def _estimate_message_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _ROW_OVERHEAD_BYTES
    )


def _group_messages(messages: DataFrame, is_duplicate: Column) -> DataFrame:
    """Group by ``key`` and ``part``, collecting the sorted messages and their faults (``given``) and the ``script``."""
    last_char = substring(rtrim("text", lit(" \t\n\v\f\r")), -1, 1)
    fault = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )

    def encode_message(message: Column) -> Column:
        initial = substring(message["role"], 1, 1)
        role_code = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        fault_code = when(message["fault"] == "truncated", upper(role_code)).otherwise(
            UNUSABLE_MESSAGE
        )
        return when(message["fault"].isNull(), role_code).otherwise(fault_code)

    parts = (
        messages.withColumn("seen", is_duplicate)
        .withColumn("fault", fault)
        .groupBy("key", "part")
    )
    parts = parts.agg(
        sort_array(collect_list(struct(*_SORT_COLUMNS, "seen", "fault"))).alias("given")
    )
    return parts.withColumn(
        "script", array_join(transform("given", encode_message), "")
    )


def _build_single_parts(messages: DataFrame) -> DataFrame:
    occurrence = row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    parts = _group_messages(
        messages.repartition("key").withColumn("part", lit(0).cast("long")),
        occurrence > 1,
    )
    null_column_types = {
        "ahead": "array<double>",
        "turn_before": "long",
        "role_before": "string",
    }
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in null_column_types.items()
    }
    return parts.withColumns(
        {"is_whole": lit(True), "state": lit(START), **null_columns}
    )


def _split_large_conversations(
    messages: DataFrame, costs: EditCosts, part_bytes: int
) -> DataFrame:
    """Split large conversations into parts. The ``total`` column must hold each conversation's estimated byte size."""
    positioned = with_running_total(
        messages.withColumn("weight", _estimate_message_bytes()),
        ["key"],
        _SORT_COLUMNS,
        "weight",
        "place",
    )
    part_size = greatest(
        lit(part_bytes), ceil(sqrt(col("total") * _ROW_OVERHEAD_BYTES))
    )
    dedup_key = struct("key", "role", sha2("text", 256).alias("digest"))
    positioned = materialize(
        positioned.withColumns(
            {"part": floor((col("place") - 1) / part_size), "content": dedup_key}
        )
    )
    first_occurrences = positioned.groupBy("content").agg(
        F.min("place").alias("first_place")
    )
    joined = salted_join(positioned, first_occurrences, "content", col("place"))
    parts = materialize(_group_messages(joined, col("place") > col("first_place")))

    planner = EditPlanner(costs)

    @arrow_udf("array<array<double>>")
    def compute_transfer_matrices(scripts: pa.Array) -> pa.Array:
        return pa.array(
            map(planner.transfer, scripts.to_pylist()), pa.list_(pa.list_(pa.float64()))
        )

    def compute_checkpoints(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by([("part", "descending")])
        cost_to_go = costs.ending
        checkpoints = [None]
        for transfer_matrix in summaries["transfer"].to_pylist()[:-1]:
            cost_to_go = (np.array(transfer_matrix).T + cost_to_go).min(axis=1)
            checkpoints.append(cost_to_go)
        return summaries.drop_columns("transfer").append_column(
            "ahead", pa.array(checkpoints, pa.list_(pa.float64()))
        )

    @arrow_udf("array<int>")
    def compute_exit_states(scripts: pa.Array, checkpoints: pa.Array) -> pa.Array:
        part_inputs = zip(scripts.to_pylist(), checkpoints.to_pylist())
        exit_states = [
            [[*planner.walk(script, state, cost_to_go)][-1].state for state in STATES]
            for script, cost_to_go in part_inputs
        ]
        return pa.array(exit_states, pa.list_(pa.int32()))

    def compute_entry_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        states = itertools.accumulate(
            summaries["exits"].to_pylist()[:-1],
            lambda state, exit_states: exit_states[state],
            initial=START,
        )
        return summaries.drop_columns("exits").append_column(
            "state", pa.array(states, pa.int32())
        )

    def build_summary_schema(columns_ddl: str) -> StructType:
        return StructType(
            [
                parts.schema["key"],
                parts.schema["part"],
                *StructType.fromDDL(columns_ddl),
            ]
        )

    checkpoints = parts.select(
        "key", "part", compute_transfer_matrices("script").alias("transfer")
    ).groupBy("key")
    checkpoints = checkpoints.applyInArrow(
        compute_checkpoints, build_summary_schema("ahead array<double>")
    )
    part_states = parts.select("key", "part", "script").join(
        checkpoints, ["key", "part"]
    )
    part_states = part_states.select(
        "key", "part", "ahead", compute_exit_states("script", "ahead").alias("exits")
    ).groupBy("key")
    part_states = part_states.applyInArrow(
        compute_entry_states, build_summary_schema("ahead array<double>, state int")
    )
    last_message = element_at("given", -1)
    part_window = Window.partitionBy("key").orderBy("part")
    prev_messages = parts.select(
        "key",
        "part",
        last_message["turn"].alias("turn"),
        last_message["role"].alias("role"),
    ).select(
        "key",
        "part",
        *(
            lag(name).over(part_window).alias(f"{name}_before")
            for name in ("turn", "role")
        ),
    )
    return parts.join(
        part_states.join(prev_messages, ["key", "part"]), ["key", "part"]
    ).withColumn("is_whole", lit(False))


def _edit_plan(costs: EditCosts) -> Column:
    """Return a part's edit plan: ``audit``, ``cost``, and each output message's ``source`` and new ``role``, if any."""
    planner = EditPlanner(costs)

    def build_plan(
        script: str, state: int, cost_to_go: tuple[float, ...] | None
    ) -> dict:
        edits = list(planner.walk(script, state, cost_to_go))
        source_indices = itertools.count()
        steps = [
            (edit, None if edit.initial == "I" else next(source_indices))
            for edit in edits
        ]
        return {
            "audit": "".join(edit.initial for edit in edits),
            "cost": sum(edit.cost for edit in edits),
            "picks": [
                (source_index, edit.role)
                for edit, source_index in steps
                if edit.initial != "D"
            ],
        }

    @arrow_udf(_PLAN_SCHEMA)
    def build_plans(
        scripts: pa.Array, states: pa.Array, checkpoints: pa.Array
    ) -> pa.Array:
        # Cache plans because most conversations share one of a few scripts.
        hashable_checkpoints = (
            vector and tuple(vector) for vector in checkpoints.to_pylist()
        )
        return pa.array(
            map(
                cache(build_plan),
                scripts.to_pylist(),
                states.to_pylist(),
                hashable_checkpoints,
            ),
            _PLAN_TYPE,
        )

    return build_plans("script", "state", "ahead")


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def build_repaired_message(plan_entry: Column) -> Column:
        source = get("given", plan_entry["source"])
        role = coalesce(plan_entry["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(
            source["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    def is_invalid_transition(message: Column, index: Column) -> Column:
        prev_role = coalesce(get("given", index - 1)["role"], "role_before")
        return ~concat(
            substring(prev_role, 1, 1), substring(message["role"], 1, 1)
        ).isin(*VALID_ROLE_PAIRS)

    def count_faults(fault: str) -> Column:
        return (
            size(F.filter("given", lambda message: message["fault"] == fault))
            .cast("long")
            .alias(fault)
        )

    turns = array_distinct(
        array_compact(array_append("given.turn", col("turn_before")))
    )
    n_missing_turns = try_subtract(array_max(turns), array_min(turns)) - (
        size(turns) - 1
    )
    return parts.withColumn("plan", _edit_plan(costs)).select(
        "key.conv_id",
        "part",
        "is_whole",
        transform("plan.picks", build_repaired_message).alias("messages"),
        when(size(turns) == 0, 0).otherwise(n_missing_turns).alias("gaps"),
        *map(count_faults, FAULTS),
        size(F.filter("given", is_invalid_transition)).cast("long").alias("illegal"),
        "plan.cost",
        "plan.audit",
    )


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    A conversation of up to about ``part_bytes`` produces one row with ``is_whole`` set. A larger one produces several
    rows, sequenced by ``part``, whose counts sum to the conversation's totals. The output columns are:

    * ``messages``: the repaired ``turn``, ``role`` and ``text``. Inserted messages have a null turn and empty text.
    * ``audit`` and ``cost``: the initials of the edits (Delete, Insert, Keep, Rerole) and their total cost. Ties are
      broken by the lexicographically smallest audit string.
    * ``blank``, ``duplicate`` and ``truncated``: input message counts by first matching fault: only ASCII whitespace,
      a previously seen role and text, or an ending other than ``.``, ``!`` or ``?``. The first two are always deleted.
    * ``gaps``: the number of missing turns between the minimum and maximum (null on 64-bit overflow).
    * ``illegal``: the number of invalid role transitions in the input. Roles are compared by their first letter.

    Messages are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty,
    messages with a null ``conv_id`` form one conversation, and repeated rows count as duplicates. Empty input
    produces no rows.
    """
    key = struct("conv_id").alias("key")
    turn = col("turn").cast("long")
    messages = messages.select(
        key,
        turn.alias("turn"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    conversation_sizes = messages.groupBy("key").agg(
        F.sum(_estimate_message_bytes()).alias("total")
    )
    oversized = materialize(conversation_sizes.filter(col("total") > part_bytes))
    if oversized.isEmpty():
        return _repair_parts(_build_single_parts(messages), costs)
    single_parts = _build_single_parts(
        join_summary(messages, oversized, ["key"], "left_anti")
    )
    split_parts = _split_large_conversations(
        materialize(join_summary(messages, oversized, ["key"], "inner")),
        costs,
        part_bytes,
    )
    return _repair_parts(single_parts, costs).unionByName(
        _repair_parts(split_parts, costs)
    )


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        (batch.schema, batch.slice(index, 1).to_pylist()[0])
        for batch in batches
        for index in range(len(batch))
    )
    for _, conversation in itertools.groupby(parts, lambda entry: entry[1]["conv_id"]):
        digest, separator, audits, metrics = hashlib.sha256(), b"", [], []
        for schema, part in conversation:
            if part["transcript"]:
                digest.update(separator + part["transcript"].encode())
                separator = b"\n"
            audits.append(part["audit"])
            metrics.append([part[name] for name in METRIC_COLUMNS])
        totals = {
            name: None if None in column else sum(column)
            for name, column in zip(METRIC_COLUMNS, zip(*metrics))
        }
        summary = (
            part | totals | {"audit": "".join(audits), "transcript": digest.hexdigest()}
        )
        yield pa.RecordBatch.from_pylist([summary], schema)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Aggregate the output of ``repair_conversations`` to one row per conversation.

    Each row has the ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256``, the digest of the messages formatted as
    ``role:text`` lines. SHA-256 is not parallelizable, so a large conversation's parts are hashed in order in one task.
    """
    lines = transform(
        "messages", lambda message: concat(message["role"], lit(":"), message["text"])
    )
    output_cols = ("conv_id", *METRIC_COLUMNS, "audit")
    transcripts = repaired.withColumn("transcript", array_join(lines, "\n"))
    single_parts = transcripts.filter("is_whole").select(
        *output_cols, sha2("transcript", 256).alias("repaired_sha256")
    )
    split_parts = transcripts.filter("NOT is_whole").select(
        *output_cols, "transcript", "part"
    )
    split_parts = (
        split_parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    return single_parts.union(
        split_parts.mapInArrow(_hash_conversations, split_parts.schema.toNullable())
    )
