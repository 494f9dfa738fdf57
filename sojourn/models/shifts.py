"""Detect sustained shifts in time in status and attribute them to dimension values.

Durations are compared as ``ln(1 + working hours)`` so that a few outliers cannot trigger a shift. Each issue
is counted once per status, week and person so that a looping issue cannot trigger one either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.analytics.durations import filter_known_status
from sojourn.functions.changes import project
from sojourn.functions.times import week_of
from sojourn.helpdesk import Helpdesk
from sojourn.operators import periods
from sojourn.operators.groups import SkewedGroups
from sojourn.runtime import broadcast_if_small, materialize

DEFAULT_MIN_OBSERVATIONS = 20
MIN_SHIFT = 0.05

# A before/after observation count ratio above this, in either direction, means traffic started or stopped.
MAX_TRAFFIC_RATIO = 5

# Thousands of weeks are tested, so scores of 2 or 3 occur by chance (multiple comparisons).
DEFAULT_MIN_SCORE = 4.0

# Dimension values that contribute less than this share of a shift are grouped into "(others)".
MIN_NAMED_SHARE = 0.05

_SERIES_KEYS = ["project", "status"]
_SHIFT_KEYS = [*_SERIES_KEYS, "shift_week"]


def build_observations(stays: SkewedGroups, dimensions_df: DataFrame) -> DataFrame:
    """Aggregate stays to one ``duration`` per issue, status, week and ``person``, and join the issue dimensions.

    ``dimensions_df`` has one row per ``issue_key`` and a string column per dimension. Missing issues count as archived.
    """
    # Decimal sums do not depend on row order, so ties between weeks break deterministically.
    duration = (
        F.expr("round(ln(1 + avg(work_seconds) / 3600), 6)")
        .cast("decimal(9, 6)")
        .alias("duration")
    )
    person = F.coalesce("author_login", F.lit("(none)")).alias("person")
    grain = ["issue_key", "status", week_of("ended").alias("week"), person]
    weekly_durations = stays.transform(
        lambda df: filter_known_status(df).groupBy(*grain).agg(duration)
    )
    enriched_df = (
        weekly_durations.lookup(dimensions_df.fillna("(none)"))
        .rows()
        .fillna("(archived)")
    )
    return enriched_df.select(project(), "*").drop("issue_key")


def detect_shifts(
    observations_df: DataFrame, weeks: int, min_score: float, min_observations: int
) -> DataFrame:
    """Detect change points per project and status by comparing the ``weeks`` before each week with those from it on.

    A ``lasting_shift`` has an absolute Welch ``t_score`` that is a local maximum and at least ``min_score``. The
    median of the weekly means must also move at least half as far as the mean, which rules out spikes. If traffic
    started or stopped at that week, the windows are not comparable and the verdict is ``traffic_change`` instead.
    A series with neither gets a single row: ``stable`` for its best candidate week, or ``insufficient_data`` if
    no week has ``min_observations`` in both windows.
    """
    weekly_df = observations_df.groupBy(*_SERIES_KEYS, "week").agg(
        F.count("*").alias("n"),
        F.sum("duration").alias("total"),
        F.expr("sum(duration * duration)").alias("squares"),
    )
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(F.unix_date("week"))

    def compute_window_stats(week_offset: int) -> Column:
        frame = series_window.rangeBetween(
            7 * week_offset, 7 * (week_offset + weeks - 1)
        )
        n, total, sum_squares = (
            F.sum(name).over(frame).cast("double") for name in ("n", "total", "squares")
        )
        return F.struct(
            n.cast("long").alias("n"),
            (total / n).alias("mean"),
            F.try_divide(sum_squares / n - (total / n) ** 2, n - 1).alias("error"),
            F.percentile(F.expr("total / n"), 0.5).over(frame).alias("median_week"),
            F.count("*").over(frame).alias("n_weeks"),
        )

    scored_df = (
        weekly_df.withColumns(
            {"old": compute_window_stats(-weeks), "new": compute_window_stats(0)}
        )
        .withColumn(
            "has_data", F.least(F.zeroifnull("old.n"), "new.n") >= min_observations
        )
        .selectExpr(
            *_SERIES_KEYS,
            "week",
            "has_data",
            "coalesce(old.n, 0) AS n_before",
            "new.n AS n_after",
            "old.mean AS level_before",
            "new.mean AS level_after",
            "if(has_data, new.mean - old.mean, NULL) / sqrt(greatest(old.error + new.error, 1e-12)) AS t_score",
            f"""least(old.n_weeks, new.n_weeks) >= {0.75 * weeks} AND abs(new.mean - old.mean) >= {MIN_SHIFT}
                AND try_divide(new.median_week - old.median_week, new.mean - old.mean) >= 0.5 AS holds""",
        )
    )
    is_candidate = F.coalesce(
        F.col("holds") & (F.abs("t_score") >= min_score), F.lit(False)
    )
    min_count = F.least("n_before", "n_after")
    max_count = F.greatest("n_before", "n_after")
    rank_key = F.struct(is_candidate, F.abs("t_score"), min_count, "week")
    is_shift = is_candidate & (
        rank_key
        == F.max(rank_key).over(
            series_window.rangeBetween(7 * (1 - weeks), 7 * (weeks - 1))
        )
    )
    is_best_week = rank_key == F.max(rank_key).over(Window.partitionBy(*_SERIES_KEYS))
    change_verdict = F.when(
        max_count > MAX_TRAFFIC_RATIO * min_count, "traffic_change"
    ).otherwise("lasting_shift")
    no_change_verdict = F.when(F.col("has_data"), "stable").otherwise(
        "insufficient_data"
    )
    verdicts_df = scored_df.withColumn(
        "verdict",
        F.when(is_shift, change_verdict).when(is_best_week, no_change_verdict),
    )
    return (
        verdicts_df.filter("verdict IS NOT NULL")
        .withColumnRenamed("week", "shift_week")
        .drop("holds", "has_data")
    )


def decompose_shifts(
    observations_df: DataFrame, shifts_df: DataFrame, weeks: int
) -> DataFrame:
    """Attribute each shift to the values of each dimension using Kitagawa decomposition.

    ``mix_effect`` comes from a change in a value's share of observations, and ``pace_effect`` from a change
    in its durations. Summed over the values of one dimension, the two effects equal the total shift.
    """
    shift_weeks_df = shifts_df.withColumn(
        "week",
        F.expr(
            f"explode(sequence(shift_week - {7 * weeks}, shift_week + {7 * weeks - 1}, INTERVAL 7 DAY))"
        ),
    )
    dimension_columns = observations_df.drop(*_SERIES_KEYS, "week", "duration").columns
    dimension_values = F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
                for name in dimension_columns
            )
        )
    )
    unpivoted_df = observations_df.join(
        broadcast_if_small(shift_weeks_df), [*_SERIES_KEYS, "week"]
    ).select("*", dimension_values)
    value_stats_df = unpivoted_df.groupBy(*_SHIFT_KEYS, "dimension", "value").agg(
        F.expr("count_if(week < shift_week) / max(n_before)").alias("share_before"),
        F.expr("count_if(week >= shift_week) / max(n_after)").alias("share_after"),
        F.expr("double(avg(duration) FILTER (WHERE week < shift_week))").alias("old"),
        F.expr("double(avg(duration) FILTER (WHERE week >= shift_week))").alias("new"),
        F.expr("max(level_before + level_after) / 2").alias("overall"),
        F.expr("max(level_after - level_before)").alias("shift"),
    )
    effects = {
        "mix_effect": F.expr(
            "(share_after - share_before) * (coalesce((old + new) / 2, old, new) - overall)"
        ),
        "pace_effect": F.expr(
            "(share_after + share_before) / 2 * coalesce(new - old, 0)"
        ),
    }
    value_label = F.expr(
        f"if(abs(mix_effect) + abs(pace_effect) >= {MIN_NAMED_SHARE} * abs(shift), value, '(others)')"
    )
    grouped_effects = value_stats_df.withColumns(effects).groupBy(
        *_SHIFT_KEYS, "dimension", value_label.alias("value")
    )
    return grouped_effects.agg(
        *(F.sum(name).alias(name) for name in ("share_before", "share_after", *effects))
    )


def detect_and_decompose_shifts(
    stays: SkewedGroups,
    dimensions_df: DataFrame,
    weeks: int,
    min_score: float,
    min_observations: int,
) -> DataFrame:
    """Return one row per lasting shift, dimension and value, plus one per other verdict. Every series is included."""
    observations_df = materialize(build_observations(stays, dimensions_df))
    verdicts_df = materialize(
        detect_shifts(observations_df, weeks, min_score, min_observations)
    )
    effects_df = decompose_shifts(
        observations_df, verdicts_df.filter("verdict = 'lasting_shift'"), weeks
    )
    attributed_df = effects_df.join(broadcast_if_small(verdicts_df), _SHIFT_KEYS)
    return attributed_df.unionByName(
        verdicts_df.filter("verdict <> 'lasting_shift'"), allowMissingColumns=True
    ).selectExpr(
        *_SHIFT_KEYS,
        "verdict",
        "t_score",
        "n_before",
        "n_after",
        "expm1(level_before) AS typical_hours_before",
        "expm1(level_after) AS typical_hours_after",
        "dimension",
        "value",
        "share_before",
        "share_after",
        "mix_effect",
        "pace_effect",
        "try_divide(mix_effect + pace_effect, level_after - level_before) AS share_of_shift",
    )


def explain_duration_shifts(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 12,
    min_score: float = DEFAULT_MIN_SCORE,
    min_observations: int = DEFAULT_MIN_OBSERVATIONS,
) -> DataFrame:
    """Detect sustained shifts in time in status and attribute them to components, priorities, types and people."""
    helpdesk = Helpdesk(spark, data_dir)
    dimensions_df = helpdesk.issues.selectExpr(
        "issue_key",
        "get(fields.components.name, 0) AS component",
        "fields.priority.name AS priority",
        "fields.issuetype.name AS issue_type",
    )
    return detect_and_decompose_shifts(
        helpdesk.stays(), dimensions_df, weeks, min_score, min_observations
    )


def explain_branch_duration_shifts(
    spark: SparkSession,
    data_dir: str,
    weeks: int = 12,
    min_score: float = DEFAULT_MIN_SCORE,
    min_observations: int = DEFAULT_MIN_OBSERVATIONS,
) -> DataFrame:
    """Detect and attribute sustained shifts in the branch tracker, using the register for issue dimensions."""
    helpdesk = Helpdesk(spark, data_dir)
    stays = periods.stays(
        helpdesk.branch_log,
        helpdesk.branch_creations,
        helpdesk.calendar,
        helpdesk.workflow,
    )
    return detect_and_decompose_shifts(
        stays, helpdesk.register, weeks, min_score, min_observations
    )
