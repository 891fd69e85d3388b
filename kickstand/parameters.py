"""Typed parameters for the named queries, with defaults derived from the reporting date."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from kickstand.periods import Period, day_before, start_of_week

HOME_COUNTRY = "XA"
BENCHMARK_COUNTRIES = ("XA", "XC")
CREW_COUNTRIES = ("XA", "XB", "XC")
RECENT_DAYS = 30


class ParameterError(ValueError):
    """Raised when a parameter is unknown, missing, malformed or of the wrong type."""


@dataclass(frozen=True)
class Parameters:
    """Parameters shared by all named queries. Each query uses only the ones it needs.

    ``market_code`` is a country code, so it can select several markets. ``market_id`` selects one
    of them in single-market queries, which default to the lowest id.
    Models train on all usable history unless ``training_weeks`` limits it to the latest weeks.
    """

    today: date
    date_from: date
    date_to: date
    as_of_date: date
    week_end_date: date
    target_date: date
    current_week_start: date
    prev_week_start: date
    market_code: str = HOME_COUNTRY
    market_id: int | None = None
    countries: tuple[str, ...] = BENCHMARK_COUNTRIES
    crew_countries: tuple[str, ...] = CREW_COUNTRIES
    limit: int = 20
    report_days: int = 7
    inactive_days: int = 14
    training_weeks: int | None = None

    @classmethod
    def for_day(cls, today: date, **overrides: object) -> Parameters:
        """Build the default parameters for the reporting date ``today`` and apply ``overrides``."""
        default_dates = {
            "date_from": today - timedelta(days=RECENT_DAYS),
            "date_to": today,
            "as_of_date": today,
            "week_end_date": today,
            "target_date": day_before(today),
            "current_week_start": start_of_week(today),
            "prev_week_start": start_of_week(today) - timedelta(weeks=1),
        }
        return cls(today=today, **(default_dates | overrides))

    @classmethod
    def from_assignments(cls, today: date, assignments: Iterable[str]) -> Parameters:
        """Like ``for_day``, but parse the overrides from ``key=value`` strings."""
        overrides = dict(
            _parse_parameter(*split_assignment(assignment))
            for assignment in assignments
        )
        return cls.for_day(overrides.pop("today", today), **overrides)

    @property
    def period(self) -> Period:
        return Period(self.date_from, self.date_to)

    @property
    def report_period(self) -> Period:
        """Today and the preceding ``report_days`` days, so a weekly report covers eight dates."""
        return Period.day(self.today).with_history(self.report_days)


# Named queries called without parameters use this fixed date so that results are reproducible.
# The catalogue, the jobs and the CLI use the current date instead.
PINNED_PARAMETERS = Parameters.for_day(date(2025, 3, 16))


def split_assignment(assignment: str) -> tuple[str, str]:
    """Split a ``key=value`` string into its key and value."""
    key, separator, value = assignment.partition("=")
    if not separator or not key.strip():
        raise ParameterError(f"Expected key=value, got {assignment!r}")
    return key.strip(), value


def _parse_count(text: str) -> int:
    if int(text) < 0:
        raise ValueError("must not be negative")
    return int(text)


def _parse_code(text: str) -> str:
    if not text.strip():
        raise ValueError("must not be empty")
    return text.strip()


def _parse_codes(text: str) -> tuple[str, ...]:
    return tuple(_parse_code(part) for part in text.split(","))


_CONVERTERS: dict[str, Callable[[str], object]] = {
    "today": date.fromisoformat,
    "date_from": date.fromisoformat,
    "date_to": date.fromisoformat,
    "as_of_date": date.fromisoformat,
    "week_end_date": date.fromisoformat,
    "target_date": date.fromisoformat,
    "current_week_start": date.fromisoformat,
    "prev_week_start": date.fromisoformat,
    "market_code": _parse_code,
    "market_id": int,
    "countries": _parse_codes,
    "crew_countries": _parse_codes,
    "limit": _parse_count,
    "report_days": _parse_count,
    "inactive_days": _parse_count,
    "training_weeks": _parse_count,
}


def _parse_parameter(key: str, text: str) -> tuple[str, object]:
    if key not in _CONVERTERS:
        raise ParameterError(
            f"Unknown parameter {key!r}; choose from {', '.join(_CONVERTERS)}"
        )
    try:
        return key, _CONVERTERS[key](text.strip())
    except ValueError as error:
        raise ParameterError(f"Bad value {text!r} for {key}: {error}") from error
