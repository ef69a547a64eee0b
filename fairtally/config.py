"""Campaign configuration: dates, thresholds, markers and point values."""

from __future__ import annotations

import calendar
import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, timedelta
from enum import StrEnum
from typing import Any


class ConfigError(ValueError):
    """Raised when the configuration is invalid."""


class Mode(StrEnum):
    """Scoring mode. Weekly awards points for three activities; monthly adds the QR code milestones."""

    WEEKLY = "weekly"
    MONTHLY = "monthly"


@dataclass(frozen=True)
class Period:
    """An inclusive date range, open-ended if ``end`` is None."""

    start: date
    end: date | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.end < self.start:
            raise ConfigError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def week_of(cls, day: date) -> Period:
        """Return the Monday-to-Sunday week containing ``day``."""
        monday = day - timedelta(days=day.weekday())
        return cls(monday, monday + timedelta(days=6))

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    def sundays(self) -> list[date]:
        """Return the end date of every week that overlaps the period."""
        if self.end is None:
            raise ConfigError("an open period has no last week")
        first = Period.week_of(self.start).end
        last = Period.week_of(self.end).end
        return [
            first + timedelta(days=offset)
            for offset in range(0, (last - first).days + 1, 7)
        ]


@dataclass(frozen=True)
class Milestone:
    """A once-a-month award to the owner of a QR code with this ``label``, at its ``target``-th valid application."""

    label: int
    target: int


@dataclass(frozen=True)
class Points:
    """Points awarded per credit for each activity."""

    filing: float = 1.0
    application: float = 3.0
    survey: float = 4.0
    channel: float = 2.5
    referral: float = 2.5

    def of(self, activity: str) -> float:
        return float(getattr(self, activity))


@dataclass(frozen=True)
class CampaignConfig:
    """A campaign's eligibility rules, point values and reporting period."""

    period: Period = Period(date(2019, 12, 16), date(2019, 12, 22))
    mode: Mode = Mode.WEEKLY

    # Applications between these two dates earn no points but still start a cooldown.
    lookback_start: date = date(2019, 9, 1)
    campaign_start: date = date(2019, 9, 20)
    campaign_days: int = 100

    cooldown_days: int = 100
    burst_seconds: int = 180
    max_address_uses: int = 8
    # A survey must exceed both thresholds.
    min_survey_seconds: int = 300
    min_finish_rate: float = 0.95
    # Season values that carry no information about a prospect: unknown, none, or every month.
    rejected_seasons: tuple[str, ...] = (
        "-1",
        "0",
        "1,2,3,4,5,6,7,8,9,10,11,12",
        "0,1,2,3,4,5,6,7,8,9,10,11,12",
    )

    points: Points = Points()
    channel: Milestone = Milestone(label=4, target=2)
    referral: Milestone = Milestone(label=5, target=3)

    # Warehouse codes for an admitted application and a manually entered filing.
    admitted_state: int = 5
    filing_source: str = "0"
    # Name substrings that identify a village bank, a retired bank and a test customer.
    bank_marker: str = "村镇银行"
    retired_marker: str = "已废弃"
    test_marker: str = "测试"

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", Mode(self.mode))
        checks = {
            "the reporting period needs an end": self.period.end is not None,
            "lookback_start must not follow campaign_start": self.lookback_start
            <= self.campaign_start,
            "campaign_days must be positive": self.campaign_days > 0,
            "cooldown_days must be positive": self.cooldown_days > 0,
            "burst_seconds must not be negative": self.burst_seconds >= 0,
            "max_address_uses must be positive": self.max_address_uses > 0,
            "min_finish_rate must lie between 0 and 1": 0 <= self.min_finish_rate <= 1,
            "milestone targets must be positive": self.channel.target > 0
            and self.referral.target > 0,
            "channel and referral codes need different labels": self.channel.label
            != self.referral.label,
        }
        errors = [message for message, passed in checks.items() if not passed]
        if errors:
            raise ConfigError("; ".join(errors))

    @property
    def since_start(self) -> Period:
        """The open-ended period in which points can be earned."""
        return Period(self.campaign_start)

    @property
    def contest(self) -> Period:
        """The period that determines the campaign's final standings."""
        return Period(
            self.campaign_start,
            self.campaign_start + timedelta(days=self.campaign_days - 1),
        )

    @property
    def milestones(self) -> dict[str, Milestone]:
        return {"channel": self.channel, "referral": self.referral}

    @property
    def highest_target(self) -> int:
        return max(milestone.target for milestone in self.milestones.values())

    @property
    def activities(self) -> tuple[str, ...]:
        """The activities that earn points in this mode, in report order."""
        milestones = self.milestones if self.mode is Mode.MONTHLY else ()
        return ("filing", *milestones, "application", "survey")

    def in_mode(self, mode: Mode) -> CampaignConfig:
        return replace(self, mode=mode)

    def with_toml(self, text: str) -> CampaignConfig:
        """Return a copy with TOML overrides applied. Raise ``ConfigError`` for unknown keys or wrong types."""
        try:
            return _apply_override(self, tomllib.loads(text), "settings")
        except ValueError as error:
            raise ConfigError(str(error)) from error


def _apply_override(default: Any, value: Any, name: str) -> Any:
    """Override ``default`` with a ``value`` of a compatible type. A TOML table overrides only the fields it sets."""
    if is_dataclass(default) and isinstance(value, dict):
        if unknown_keys := value.keys() - {field.name for field in fields(default)}:
            raise ConfigError(f"unknown in {name}: {', '.join(sorted(unknown_keys))}")
        return replace(
            default,
            **{
                key: _apply_override(getattr(default, key), item, key)
                for key, item in value.items()
            },
        )
    if type(value) is type(default):
        return value
    if (type(value), type(default)) in {(int, float), (list, tuple), (str, Mode)}:
        return type(default)(value)
    raise ConfigError(f"{name} has to be like {default!r}, not {value!r}")


WEEKLY = CampaignConfig()
MONTHLY = CampaignConfig(period=Period.month_of(date(2019, 11, 1)), mode=Mode.MONTHLY)
