"""Base class for streaming jobs that apply each micro-batch to their stored result exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fairtally.config import WEEKLY, CampaignConfig, ConfigError, Mode
from fairtally.functions.checksums import fingerprint
from fairtally.sources.files import Folder
from fairtally.sources.keyed import KeyedTable
from fairtally.sources.store import Store, StoreView, Transaction
from fairtally.sources.warehouse import Warehouse
from fairtally.streaming.bundles import BUNDLES, CHAINED_BUNDLES
from fairtally.streaming.lookups import MAX_BROADCAST_BYTES, Lookups

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    previous = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, number)
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, previous)


class LiveJob(ABC):
    """A streaming job that keeps ``table`` up to date. The warehouse tables listed in ``follows`` must be streams.

    All job state is held in Spark's state store. The table is only a sink and is never an input to a micro-batch.
    """

    follows: ClassVar[tuple[str, ...]]
    table: ClassVar[KeyedTable]

    def __init__(
        self,
        warehouse: Warehouse,
        config: CampaignConfig = WEEKLY,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        if static_tables := [
            table for table in self.follows if not warehouse[table].isStreaming
        ]:
            raise ValueError(
                f"{type(self).__name__} needs a stream of {' and '.join(static_tables)}"
            )
        self.warehouse = warehouse
        self.config = replace(config, period=config.contest, mode=Mode.WEEKLY)
        self._max_broadcast_bytes = max_broadcast_bytes

    @abstractmethod
    def updates(self, lookups: Lookups) -> DataFrame:
        """Return a stream of the new and changed rows of ``table``."""

    def apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Upsert one micro-batch of ``updates``. Reading it updates the state, so it must be read once and in full."""
        self.table.upsert(transaction, batch_df)

    @classmethod
    def result(cls, store: StoreView) -> DataFrame:
        """Return the result as of the last committed batch. Any session can read it, even while the job is running."""
        return cls.table.read(store)

    def start(
        self, folder: str, n_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start a query that updates the store in ``folder``. Restarting on the same folder resumes from its checkpoint.

        Writes are idempotent because the batch ID is committed atomically with the batch's changes. If Spark
        stops before recording a batch as complete and then replays it, the batch is not applied again.

        ``n_partitions`` sets the number of state partitions and defaults to the session's shuffle partitions. Spark
        fixes this number on the first start and never coalesces small partitions, so one to a few per core works
        better than a typical batch setting.
        """
        spark = self.warehouse.spark
        rules_hash = fingerprint(self.config, BUNDLES, CHAINED_BUNDLES)
        store = Store(spark, folder)
        if store.progress.get("rules", rules_hash) != rules_hash:
            raise ConfigError(
                f"{folder} was made under other rules or state layout; start in a new output folder"
            )

        def process_batch(batch_df: DataFrame, number: int) -> None:
            last_committed = store.progress.get("batch", -1)
            if number not in (last_committed, last_committed + 1):
                raise RuntimeError(
                    f"{folder} holds batch {last_committed}, but its stream is at batch {number}"
                )
            if number > last_committed:
                with store.transaction() as transaction:
                    self.apply(transaction, batch_df)
                    transaction.progress.update(batch=number, rules=rules_hash)
            else:
                # Consume the replayed batch anyway: Spark only saves a batch's state while the batch is being read.
                batch_df.write.format("noop").mode("append").save()

        if spark.conf.get(_STATE_STORE, None) is None:
            spark.conf.set(_STATE_STORE, _ROCKSDB)
        is_resuming = bool(Folder(spark, folder).children("_stream/offsets"))
        updates_df = self.updates(
            Lookups(spark, f"{folder}/_lookups", is_resuming, self._max_broadcast_bytes)
        )
        writer = updates_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{folder}/_stream"
        )
        with (
            _override_shuffle_partitions(spark, n_partitions)
            if n_partitions
            else nullcontext()
        ):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(process_batch)
                .start()
            )

    def catch_up(self, folder: str, n_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(folder, n_partitions, availableNow=True).awaitTermination()
        return self.result(Store(self.warehouse.spark, folder))
