"""Per-helpdesk configuration: status names, office hours and monthly report filters."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date, timedelta

from pyspark.sql import SparkSession

SETTINGS_PREFIX = "spark.sojourn"

# Jobs never read the system clock, so reruns are deterministic. They use this as-of date
# when the caller does not provide one.
DEFAULT_AS_OF = date(2023, 5, 15)


def get_setting(spark: SparkSession, name: str, default: str | None) -> str | None:
    """The session's value of ``spark.sojourn.<name>``."""
    return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", default)


@dataclass(frozen=True)
class Workflow:
    """Names of the statuses with special handling, and the login prefix of automation accounts."""

    new: str = "Новая"
    done: str = "Выполнено"
    returned: str = "Возвращено"
    closed: str = "Закрыто"
    automation: str = "robot."
    in_progress: str = "В работе"

    @classmethod
    def from_session(cls, spark: SparkSession) -> Workflow:
        """The defaults, changed by settings such as ``spark.sojourn.workflow.closed=Closed``."""
        return cls(
            **{
                field.name: get_setting(spark, f"workflow.{field.name}", field.default)
                for field in fields(cls)
            }
        )


@dataclass(frozen=True)
class Schedule:
    """Office hours as ``HH:MM`` and the ISO weekdays (Monday is 1) on which the office is closed."""

    opens: str = "09:00"
    closes: str = "18:00"
    weekend: tuple[int, ...] = (6, 7)

    def __post_init__(self) -> None:
        if not 0 <= self.opening_second < self.closing_second <= 24 * 3600:
            raise ValueError(
                f"Office hours {self.opens}-{self.closes} must open before they close, within one day"
            )
        if not set(self.weekend) < set(range(1, 8)):
            raise ValueError(
                f"The weekend {self.weekend} must list ISO weekdays and leave at least one working day"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> Schedule:
        """The defaults, changed by settings such as ``spark.sojourn.schedule.weekend=5,6``."""
        weekend = get_setting(
            spark, "schedule.weekend", ",".join(map(str, cls.weekend))
        )
        return cls(
            opens=get_setting(spark, "schedule.opens", cls.opens),
            closes=get_setting(spark, "schedule.closes", cls.closes),
            weekend=tuple(int(day) for day in weekend.split(",") if day.strip()),
        )

    @property
    def opening_second(self) -> int:
        return _second_of_day(self.opens)

    @property
    def closing_second(self) -> int:
        return _second_of_day(self.closes)

    @property
    def day_seconds(self) -> int:
        """The length of one working day in seconds."""
        return self.closing_second - self.opening_second


def _second_of_day(time_of_day: str) -> int:
    hours, minutes = time_of_day.split(":")
    return int(hours) * 3600 + int(minutes) * 60


@dataclass(frozen=True)
class Selection:
    """Filters that select the closed issues for a monthly report. ``None`` disables a filter.

    ``saved_filter`` names a built-in predicate or one defined by the ``spark.sojourn.filter.<name>`` setting.
    If ``limit`` is set, the newest issues in excess of it are excluded and reported.
    """

    projects: tuple[str, ...] | None = ("DESK", "CARE")
    excluded_type: str | None = "Sub-task"
    saved_filter: str | None = "without_test_label"
    limit: int | None = None


# The monthly jobs emulate an issue tracker search, which returns at most this many issues.
MONTHLY_SEARCH = Selection(limit=200_000)


def previous_month(as_of: date) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) dates of the month before ``as_of``."""
    end = as_of.replace(day=1)
    return (end - timedelta(days=1)).replace(day=1), end
