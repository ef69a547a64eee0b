"""A streaming job that consumes ``survey_answers`` and ``photo_answers``."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    lit,
    map_from_entries,
    map_values,
)

from fairtally.plans.completion import (
    ANSWER_TABLES,
    SURVEY_WORD_KEY,
    build_all_answer_bitmasks,
    collect_survey_bitmaps,
    build_required_bitmasks,
)
from fairtally.plans.surveys import meets_min_finish_rate
from fairtally.sources.keyed import KeyedTable
from fairtally.streaming.live import LiveJob
from fairtally.streaming.lookups import Lookup, Lookups
from fairtally.streaming.state import KeyedRule, pre_aggregate


class _AnsweredQuestions(KeyedRule):
    """Merges a survey's bitmasks of answered required questions with bitwise OR and counts the set bits."""

    remembers = "n_required bigint, words array<struct<word: bigint, answered: bigint>>"
    emits = "n_required bigint, n_answered bigint"

    def advance(self, key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        n_required, stored_bitmasks = self.state.get() or (0, [])
        bitmasks = dict(stored_bitmasks)
        for row_n_required, word_index, mask in rows:
            n_required, bitmasks[word_index] = (
                max(n_required, row_n_required),
                bitmasks.get(word_index, 0) | mask,
            )
        self.state.update((n_required, list(bitmasks.items())))
        return [
            (n_required, sum((mask % 2**64).bit_count() for mask in bitmasks.values()))
        ]


class SurveyProgress(LiveJob):
    """Tracks the finish rate of every survey with at least one answered required question.

    The state is a per-survey bitmap of those questions, so it is bounded by the questionnaire size and duplicate
    answers count once. Answers are pre-aggregated into 64-bit masks before the lookup join and the shuffle.
    """

    follows = tuple(ANSWER_TABLES)
    table = KeyedTable(
        "survey_progress",
        "research_apply_id bigint, n_required bigint, n_answered bigint, finish_rate double, completion_ok boolean",
        keys=("research_apply_id",),
    )

    def updates(self, lookups: Lookups) -> DataFrame:
        (survey_key,) = self.table.keys
        required_df = collect_survey_bitmaps(
            build_required_bitmasks(self.warehouse, self.config), "required"
        )
        answers_df = pre_aggregate(
            build_all_answer_bitmasks(self.warehouse),
            SURVEY_WORD_KEY,
            answered=("bit_or", "answered"),
        )
        required_masks = map_from_entries("required")
        n_required = aggregate(
            map_values(required_masks), lit(0), lambda acc, mask: acc + bit_count(mask)
        )
        masked_df = lookups.join(
            answers_df, Lookup("required_questions", required_df, survey_key)
        ).withColumns(
            {
                "n_required": n_required,
                "answered": col("answered").bitwiseAND(required_masks[col("word")]),
            }
        )
        progress_df = _AnsweredQuestions().over(
            masked_df.filter("answered <> 0"),
            [survey_key],
            "n_required",
            "word",
            "answered",
        )
        rates_df = progress_df.withColumn(
            "finish_rate", col("n_answered") / col("n_required")
        )
        return rates_df.withColumn("completion_ok", meets_min_finish_rate(self.config))
