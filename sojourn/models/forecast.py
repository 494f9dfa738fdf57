"""Forecast new issues per day using a level, a linear trend and a multiplicative seasonal factor per day type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.changes import project
from sojourn.functions.times import iso_weekday
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.periods import get_earliest_creations
from sojourn.runtime import materialize

# The full history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 42

# A project's own weekly seasonality outweighs the pooled helpdesk estimate once it is based on more issues than this.
PRIOR_ISSUES = 50


def _daily_counts(
    creations: DataFrame, calendar: WorkCalendar, start: date, days: int
) -> DataFrame:
    """Count new issues per project and ``day`` (offset from ``start``), zero-filled from the project's first issue."""
    day = F.datediff(F.to_date("create_date"), F.lit(start)).alias("day")
    creation_days = (
        get_earliest_creations(creations)
        .select(project(), day)
        .filter(F.col("day") < days)
    )
    counts = materialize(creation_days.groupBy("project", "day").count())
    first_days = (
        counts.groupBy("project").agg(F.min("day").alias("first")).filter("first < 0")
    )
    date_spine = first_days.selectExpr(
        "project", f"explode(sequence(first, {days - 1})) AS day"
    )
    daily = date_spine.join(counts, ["project", "day"], "left").select(
        "project",
        "day",
        F.date_add(F.lit(start), "day").alias("cal_date"),
        F.zeroifnull("count").alias("actual"),
    )

    # Non-working days share one day type. A working day on a weekend counts as the last day of the working week.
    weekend = calendar.schedule.weekend
    weekday = iso_weekday("cal_date")
    day_type = (
        F.when(~F.col("is_working"), 0)
        .when(weekday.isin(*weekend), max(set(range(1, 8)) - set(weekend)))
        .otherwise(weekday)
    )
    return daily.withColumn("is_working", calendar.is_working("cal_date")).withColumn(
        "kind", day_type
    )


def _decayed_sum(expression: str) -> Column:
    """Sum ``expression`` over the days before the forecast, with weights that decay exponentially with age."""
    return F.expr(
        f"sum(if(day < 0, pow(0.5, -day / {HALF_LIFE_DAYS}) * ({expression}), 0))"
    )


def _decayed_window_sum(expression: str, *partition_keys: str) -> Column:
    return _decayed_sum(expression).over(Window.partitionBy(*partition_keys))


def _with_seasonal_factors(daily: DataFrame) -> DataFrame:
    """Add each day type's ratio to the project's daily average, shrunk towards the pooled ratio for sparse data."""
    daily = materialize(
        daily.withColumn(
            "average",
            _decayed_window_sum("actual", "project")
            / _decayed_window_sum("1", "project"),
        )
    )
    pooled = daily.groupBy("kind").agg(
        F.try_divide(_decayed_sum("actual"), _decayed_sum("average")).alias("pooled")
    )
    prior = PRIOR_ISSUES * F.coalesce("pooled", F.lit(1.0))
    factor = (_decayed_window_sum("actual", "project", "kind") + prior) / (
        _decayed_window_sum("average", "project", "kind") + PRIOR_ISSUES
    )
    # Safe to broadcast: there are at most eight day types.
    return daily.join(F.broadcast(pooled), "kind", "left").withColumn("factor", factor)


def fit_intake_forecast(
    creations: DataFrame, calendar: WorkCalendar, start: date, days: int
) -> DataFrame:
    """Fit a weighted linear trend to each project's daily counts, shrinking noisy slopes towards zero."""
    exposure = _decayed_window_sum("factor", "project")
    centred = _with_seasonal_factors(
        _daily_counts(creations, calendar, start, days)
    ).withColumns(
        {
            "level": _decayed_window_sum("actual", "project") / exposure,
            "offset": F.col("day")
            - _decayed_window_sum("factor * day", "project") / exposure,
        }
    )
    sum_of_squares = _decayed_window_sum("factor * offset * offset", "project")
    fitted = centred.withColumns(
        {
            "slope": F.try_divide(
                _decayed_window_sum("actual * offset", "project"), sum_of_squares
            ),
            "noise": F.try_divide("level", sum_of_squares),
        }
    )
    shrunk_slope = (
        "coalesce(slope * greatest(1 - try_divide(noise, slope * slope), 0), 0)"
    )
    forecast = F.expr(
        f"round(greatest(level + {shrunk_slope} * offset, 0) * factor, 6)"
    )
    return fitted.filter("day >= 0").select(
        "project", "cal_date", "is_working", "actual", forecast.alias("forecast")
    )


def forecast_daily_intake(
    spark: SparkSession, data_dir: str, start: date = date(2023, 4, 17), days: int = 28
) -> DataFrame:
    """Forecast each project's new issues per day from ``start``, and include the actual counts for comparison."""
    helpdesk = Helpdesk(spark, data_dir)
    return fit_intake_forecast(helpdesk.creations, helpdesk.calendar, start, days)
