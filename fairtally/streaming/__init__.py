"""Structured Streaming implementations of the rules.

Rows may arrive out of order and late data is never dropped, so there are no watermarks: a late row
updates the stored result instead.
"""

import sys

from pyspark import cloudpickle

from fairtally.streaming.completion import SurveyProgress
from fairtally.streaming.filings import (
    AddressCapCounts,
    BurstAlerts,
    FirstFilingRegister,
)
from fairtally.streaming.live import LiveJob

# Pickle the rules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIVE_JOBS: dict[str, type[LiveJob]] = {
    "first_filing_register": FirstFilingRegister,
    "burst_alerts": BurstAlerts,
    "address_cap_counts": AddressCapCounts,
    "survey_progress": SurveyProgress,
}
