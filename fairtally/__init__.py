"""Audit and score a sales-incentive campaign on Spark."""

from fairtally.config import MONTHLY, WEEKLY, CampaignConfig, Mode, Period

__all__ = ["MONTHLY", "WEEKLY", "CampaignConfig", "Mode", "Period"]
