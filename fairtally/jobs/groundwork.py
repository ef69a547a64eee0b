"""Intermediate results computed once per period and shared by the audit and scoring jobs."""

from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from fairtally.analysis.parse_losses import parse_loss_counters
from fairtally.config import CampaignConfig
from fairtally.plans.completion import compute_finish_rates
from fairtally.plans.filings import get_relevant_filings
from fairtally.plans.tasks import build_task_history, build_task_details
from fairtally.sources.warehouse import Warehouse
from fairtally.workspace import run_concurrently, materialize, materialize_all

_PARSE_LOSS_TABLES = ("applicants", "filings")


@dataclass(frozen=True)
class SharedIntermediates:
    """A period's task history, finish rates, task details and per-table parse loss counts.

    Jobs compute any missing values. ``filings`` comes from ``get_relevant_filings`` and replaces the full table.
    """

    tasks: DataFrame | None = None
    rates: DataFrame | None = None
    losses: dict[str, DataFrame] = field(default_factory=dict)
    particulars: DataFrame | None = None
    filings: DataFrame | None = None

    @classmethod
    def lay(cls, warehouse: Warehouse, config: CampaignConfig) -> Self:
        """Compute and materialize all intermediates for ``config.period``."""
        steps = [
            lambda: build_task_history(warehouse, config, config.period),
            lambda: materialize(compute_finish_rates(warehouse, config, config.period)),
            lambda: materialize_all(
                *(
                    warehouse[table].agg(*parse_loss_counters(table))
                    for table in _PARSE_LOSS_TABLES
                )
            ),
            lambda: build_task_details(warehouse, config, config.period),
            lambda: get_relevant_filings(warehouse, config, config.period),
        ]
        tasks, rates, loss_counts, task_details, filings = run_concurrently(
            warehouse.spark, steps
        )
        return cls(
            tasks,
            rates,
            dict(zip(_PARSE_LOSS_TABLES, loss_counts, strict=True)),
            task_details,
            filings,
        )
