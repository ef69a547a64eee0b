"""Cooldown deduplication: keep a key's first row, then each row at least one cooldown after the last *kept* one.

Whether a row is kept depends on which earlier rows were kept. No window frame can express that, so the rule
is a fold over each key's timeline. To keep the timeline short for hot keys, time is split into *buckets* and
each bucket is first reduced to one entry. The fold is then bounded by the time range, not the row count:

* With calendar days, a bucket is a day, and only its earliest row can be kept.
* With elapsed time, a bucket is an hour, and a cooldown can expire partway through one. It always expires
  in the hour exactly one cooldown after the hour in which it started. Hours that are equal modulo the
  cooldown form a *lane*, and each lane is scanned independently. If the hour of expiry has no row late enough,
  the next kept row is the earliest of some other hour. Each hour's entry is therefore the *chain* of rows that
  would be kept within its lane if its earliest row were kept, and the fold concatenates these chains.

A key has at most 366 daily or 8,784 hourly entries per year, and a lane holds at most 3,600
rows for each cooldown that fits into the timeline.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fairtally.config import Period
from fairtally.functions.times import (
    SECONDS_PER_DAY,
    day_number,
    during,
    second_number,
    on_or_before_end,
)
from fairtally.operators.per_key import first_per_key, group_for_sorting

# A row's time as an integer: the day number for calendar days, or the second number for elapsed time.
TICK = "_tick"
# Whether a row is known to share none of its keys with another row.
IS_SINGLETON = "_alone"
_SECONDS_PER_BUCKET = 3_600


class Grain(Enum):
    """How the gap between two rows is measured: in calendar dates, or in full 24-hour days."""

    CALENDAR = auto()
    ELAPSED = auto()


def _last(items: Column) -> Column:
    return element_at(items, -1)


def _apply_cooldown(entries: Column, gap: Column | int) -> Column:
    """Return the entries of a sorted array that are kept by a cooldown of ``gap`` ticks."""

    def append_if_eligible(acc: Column, entry: Column) -> Column:
        return when(
            entry[TICK] - _last(acc)[TICK] >= gap, concat(acc, array(entry))
        ).otherwise(acc)

    return aggregate(entries, F.slice(entries, 1, 1), append_if_eligible)


@dataclass(frozen=True)
class Cooldown:
    """A cooldown of ``days`` over rows ordered by ``time`` (in whole seconds), then by the unique ``id``.

    A row exactly ``days`` after the last kept one is kept, and rejected rows never reset the cooldown.
    Rows with a null time or key are dropped and do not affect other rows.
    """

    days: int
    time: str
    id: str
    grain: Grain = Grain.CALENDAR

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a cooldown lasts at least one day")

    def filter(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows that the cooldown keeps."""
        timelines = self.timelines(self.candidates(df, keys), keys)
        return timelines.select(*keys, inline_outer("kept")).select(*df.columns)

    def filter_with_counts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like ``filter``, but add days since the previous kept row (``gap_days``) and rows blocked (``n_blocked``).

        Counts are aggregated per bucket, so only calendar days are supported; use ``flag`` for elapsed time.
        """
        if self.grain is not Grain.CALENDAR:
            raise ValueError(
                "blocked rows can be counted per cell only for calendar days"
            )
        timelines = self.timelines(self.candidates(df, keys, _size=count("*")), keys)

        def with_counts(row: Column, index: Column) -> Column:
            cooldown_entries = F.filter(
                "entries",
                lambda entry: (entry[TICK] - row[TICK]).between(0, self.days - 1),
            )
            n_blocked = aggregate(
                cooldown_entries["_size"],
                lit(-1).cast("long"),
                lambda acc, size: acc + size,
            )
            return row.withField(
                "gap_days", row[TICK] - get("kept", index - 1)[TICK]
            ).withField("n_blocked", n_blocked)

        deduped_df = timelines.select(
            *keys, inline_outer(transform("kept", with_counts))
        )
        return deduped_df.select(*df.columns, "gap_days", "n_blocked")

    def cascade(
        self,
        df: DataFrame,
        key_sets: Iterable[Sequence[str]],
        period: Period | None = None,
    ) -> DataFrame:
        """Filter by each key set in turn, so that each pass sees only the rows kept by earlier passes.

        With a ``period``, only rows within it are returned. Earlier rows still block; later ones are not read.
        If ``df`` comes from ``mark_singletons``, singleton rows skip the passes and the flag column is dropped.
        """
        remaining_df, key_sets = self._history(df, period), list(key_sets)
        if IS_SINGLETON in df.columns:
            singletons = remaining_df.filter(IS_SINGLETON).dropna(
                subset=[self.time, *(key for keys in key_sets for key in keys)]
            )
            non_singletons = remaining_df.filter(~col(IS_SINGLETON)).drop(IS_SINGLETON)
            return self.cascade(non_singletons, key_sets, period).unionByName(
                self._reported(singletons.drop(IS_SINGLETON), period)
            )
        for keys in key_sets:
            remaining_df = self.filter(remaining_df, keys)
        return self._reported(remaining_df, period)

    def flag(
        self,
        df: DataFrame,
        key_sets: Mapping[str, Sequence[str]],
        period: Period | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Evaluate all rows against each named key set independently. ``period`` works as in ``cascade``.

        Each key set adds ``<name>_kept``, ``<name>_previous`` (the last kept row before this one, as a
        struct with its time, id and the ``carry`` columns) and ``<name>_gap_days`` (the days since that
        row). The last two are null for a key's first row. A row with a null key in one key set is still
        evaluated for the others, but is not returned. ``df`` is read several times, so materialize it
        if it is expensive to compute.
        """
        history_df = self._history(df, period)
        flagged_df = self._reported(df, period).withColumn(TICK, self._tick())
        flagged_df = flagged_df.withColumn("_cell", self._cell(col(TICK)))
        for name, keys in key_sets.items():
            buckets = self._cell_verdicts(
                history_df.select(*keys, self.time, self.id, *carry), keys, period
            )
            flagged_df = (
                flagged_df.join(buckets, [*keys, "_cell"])
                .withColumns(self._verdict(name))
                .drop("_winner", "_before")
            )
        return flagged_df.drop(TICK, "_cell")

    def candidates(
        self, df: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Return the earliest row per key and tick (a day or a second), since no other row can be kept."""
        ticks_df = df.dropna(subset=[*keys, self.time]).withColumn(TICK, self._tick())
        return first_per_key(
            ticks_df, [*keys, TICK], [self.time, self.id], **aggregates
        )

    def timelines(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return two sorted arrays per key: each bucket's earliest candidate (``entries``) and the ``kept`` rows."""
        entry = struct(
            TICK, *[name for name in candidates.columns if name not in (*keys, TICK)]
        )
        if self.grain is Grain.CALENDAR:
            entries = _collect_sorted(candidates, keys, entry, "entries")
            return entries.withColumn(
                "kept", _apply_cooldown(col("entries"), self._gap)
            )

        def append_if_eligible(acc: Column, chain: Column) -> Column:
            return when(
                chain[0][TICK] - _last(acc)[TICK] >= self._gap, concat(acc, chain)
            ).otherwise(acc)

        chains = col("chains")
        return _collect_sorted(
            self._chains(candidates, keys, entry), keys, col("chain"), "chains"
        ).select(
            *keys,
            transform(chains, lambda chain: chain[0]).alias("entries"),
            aggregate(chains, chains[0], append_if_eligible).alias("kept"),
        )

    def _chains(
        self, candidates: DataFrame, keys: Sequence[str], entry: Column
    ) -> DataFrame:
        """For each key and hour, return the rows kept within that hour's lane, assuming its earliest row is kept."""
        lane = col("lane")

        def is_first_in_bucket(row: Column, index: Column) -> Column:
            return (index == 0) | (self._cell(row[TICK]) > get(lane, index - 1)[TICK])

        def extend_chain(chain: Column, row: Column) -> Column:
            expiry = _last(chain)[TICK] + self._gap
            return when(
                expiry.between(self._cell(row[TICK]), row[TICK]),
                concat(chain, array(row)),
            ).otherwise(chain)

        phased_df = candidates.withColumn("_phase", self._cell(col(TICK)) % self._gap)
        chains = transform(
            F.filter(lane, is_first_in_bucket),
            lambda start: aggregate(lane, array(start), extend_chain),
        )
        chains = when(F.size(lane) == 1, array(lane)).otherwise(chains)
        return _collect_sorted(phased_df, [*keys, "_phase"], entry, "lane").select(
            *keys, explode_outer(chains).alias("chain")
        )

    def _cell_verdicts(
        self, df: DataFrame, keys: Sequence[str], period: Period | None
    ) -> DataFrame:
        """For each key and bucket, return its kept row (``_winner``) and the last one kept earlier (``_before``)."""
        timelines = self.timelines(self.candidates(df, keys), keys)
        buckets = self._reported(
            timelines.select(*keys, "kept", inline_outer("entries")), period
        )
        bucket_start = self._cell(col(TICK))
        return buckets.select(
            *keys,
            bucket_start.alias("_cell"),
            get(
                F.filter("kept", lambda row: self._cell(row[TICK]) == bucket_start), 0
            ).alias("_winner"),
            try_element_at(
                F.filter("kept", lambda row: row[TICK] < bucket_start), lit(-1)
            ).alias("_before"),
        )

    def _verdict(self, prefix: str) -> dict[str, Column]:
        kept_row = col("_winner")
        timestamp = col(self.time)
        row_id = col(self.id)
        is_after_kept = (kept_row[self.time] < timestamp) | (
            (kept_row[self.time] == timestamp) & (kept_row[self.id] < row_id)
        )
        previous = when(is_after_kept, kept_row).otherwise(col("_before"))
        return {
            f"{prefix}_kept": kept_row[self.id].eqNullSafe(row_id),
            f"{prefix}_previous": previous.dropFields(TICK),
            f"{prefix}_gap_days": floor(
                (col(TICK) - previous[TICK]) / self._ticks_per_day
            ).cast("int"),
        }

    def _history(self, df: DataFrame, period: Period | None) -> DataFrame:
        return (
            df
            if period is None
            else df.filter(on_or_before_end(col(self.time), period))
        )

    def _reported(self, df: DataFrame, period: Period | None) -> DataFrame:
        return df if period is None else df.filter(during(col(self.time), period))

    def _tick(self) -> Column:
        return (day_number if self.grain is Grain.CALENDAR else second_number)(
            col(self.time)
        )

    def _cell(self, tick: Column) -> Column:
        """Return the first tick of the bucket that contains ``tick``."""
        return (
            tick if self.grain is Grain.CALENDAR else tick - tick % _SECONDS_PER_BUCKET
        )

    @property
    def _ticks_per_day(self) -> int:
        return 1 if self.grain is Grain.CALENDAR else SECONDS_PER_DAY

    @property
    def _gap(self) -> int:
        return self.days * self._ticks_per_day


def _collect_sorted(
    df: DataFrame, keys: Sequence[str], item: Column, output_col: str
) -> DataFrame:
    return (
        group_for_sorting(df, keys)
        .agg(sort_array(collect_list(item)).alias(output_col))
        .select(*keys, output_col)
    )


def mark_singletons(
    df: DataFrame, key_sets: Iterable[Sequence[str]], id_col: str
) -> DataFrame:
    """Add ``IS_SINGLETON``, which is true only if the row's id and its key in each of ``key_sets`` are all unique.

    A singleton neither blocks nor is blocked in a cooldown over ``df`` or any subset of it. Only key hashes
    are counted, so a hash collision just leaves the affected rows unflagged. ``df`` is read twice.
    """
    hashes = [xxhash64(lit(index), *keys) for index, keys in enumerate(key_sets)]
    hashed_keys = df.select(id_col, explode(array(*hashes)).alias("_key"))
    key_counts = hashed_keys.groupBy("_key").agg(
        count("*").alias("_n_uses"), F.min(id_col).alias(id_col)
    )
    unique_key_counts = (
        key_counts.filter(col("_n_uses") == 1)
        .groupBy(id_col)
        .agg(count("*").alias("_n_own"))
    )
    is_singleton = col("_n_own").eqNullSafe(len(hashes)) & (
        count("*").over(Window.partitionBy(id_col)) == 1
    )
    return df.join(unique_key_counts, id_col, "left").select(
        *df.columns, is_singleton.alias(IS_SINGLETON)
    )


def sweep_cooldowns(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, lengths_col: str
) -> DataFrame:
    """Apply calendar-day cooldowns of several lengths without reshuffling the rows for each length.

    The array column ``lengths_col`` lists the cooldown lengths, in days, that apply to a row. It is filtered to
    the lengths that keep the row, so calls can be chained into a cascade. Rows rejected by all are dropped.
    """
    ticks_df = df.dropna(subset=[*keys, time_col]).withColumn(
        TICK, day_number(col(time_col))
    )
    candidates = first_per_key(ticks_df, [*keys, TICK, lengths_col], [time_col, id_col])
    other_cols = [name for name in df.columns if name not in (*keys, time_col, id_col)]
    timelines = _collect_sorted(
        candidates, keys, struct(TICK, time_col, id_col, *other_cols), "entries"
    )

    def evaluate_cooldown(days: Column) -> Column:
        applicable_entries = F.filter(
            "entries", lambda entry: array_contains(entry[lengths_col], days)
        )
        return struct(
            days.alias("days"),
            _apply_cooldown(applicable_entries, days)[id_col].alias("ids"),
        )

    results = transform(
        sort_array(array_distinct(flatten(col("entries")[lengths_col]))),
        evaluate_cooldown,
    )
    evaluated_df = timelines.withColumn("_walks", results).select(
        *keys, "_walks", inline_outer("entries")
    )
    passing_lengths = F.filter(
        "_walks", lambda result: array_contains(result["ids"], col(id_col))
    )["days"]
    return (
        evaluated_df.withColumn(lengths_col, passing_lengths)
        .filter(F.size(lengths_col) > 0)
        .select(*df.columns)
    )
