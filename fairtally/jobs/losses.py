"""Count unparseable values during a job's existing table scans."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import lit

from fairtally.analysis.parse_losses import parse_loss_counters, summarize_parse_losses
from fairtally.sources.store import StoreView
from fairtally.sources.warehouse import Warehouse
from fairtally.workspace import run_concurrently

PARSE_LOSSES = "parse_losses"


def list_reports(store: StoreView) -> list[str]:
    """List the report tables in an audit or scoring store, excluding ``parse_losses``."""
    return [table for table in store.tables() if table != PARSE_LOSSES]


class _ObservedWarehouse(Warehouse):
    def __init__(
        self, source: Warehouse, table: str, observations: list[Observation]
    ) -> None:
        super().__init__(source.spark)
        self._source = source
        self._table = table
        self._observations = observations

    def as_stored(self, table: str) -> DataFrame:
        return self._source.as_stored(table)

    def shards(self, *tables: str) -> list[Warehouse]:
        return [
            _ObservedWarehouse(shard, self._table, self._observations)
            for shard in self._source.shards(*tables)
        ]

    def _open(self, table: str) -> DataFrame:
        if table != self._table:
            return self._source[table]
        self._observations.append(observation := Observation())
        return self._source[table].observe(observation, *parse_loss_counters(table))


class ParseLossCollector:
    """Collects metrics for a ``parse_loss_report`` with ``DataFrame.observe`` while a job reads its tables.

    Tables whose ``parse_loss_counters`` results are passed in ``precomputed`` are not counted again.
    """

    def __init__(
        self, warehouse: Warehouse, precomputed: Mapping[str, DataFrame] | None = None
    ) -> None:
        self._warehouse = warehouse
        self._known = precomputed or {}
        self._observations: dict[str, list[Observation]] = defaultdict(list)

    def watching(self, table: str) -> Warehouse:
        """Return the warehouse for the one step that fully scans ``table``. Observing it blocks predicate pushdown."""
        observations = self._observations[table]
        return (
            self._warehouse
            if table in self._known
            else _ObservedWarehouse(self._warehouse, table, observations)
        )

    def report(self) -> DataFrame:
        """Return parse losses for the observed tables. Blocks until the steps that scan them have run."""
        counts = run_concurrently(
            self._warehouse.spark,
            [partial(self._counts, table) for table in self._observations],
        )
        return summarize_parse_losses(
            dict(zip(self._observations, counts, strict=True))
        ).coalesce(1)

    def _counts(self, table: str) -> DataFrame:
        """Return the observed metrics if each row was counted exactly once; otherwise rescan the table.

        A scan is partly retried when an executor is lost, and pruned when the other side of its join is empty.
        Both cases are detected by checking the row count, which Parquet provides without reading any columns.
        """
        if table in self._known:
            return self._known[table]
        df, metrics = self._warehouse[table], Counter()
        try:
            for observation in self._observations[table]:
                metrics.update(observation.get)
        except Py4JJavaError:
            metrics.clear()
        if metrics.get("n_rows") != df.count():
            return df.agg(*parse_loss_counters(table))
        return df.sparkSession.range(0, 1, 1, 1).select(
            [lit(n).alias(name) for name, n in metrics.items()]
        )
