"""Approximate analytics using sketches and sampling, for datasets where exact results are too expensive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.analytics.durations import ALL, PERCENTILES, filter_known_status
from sojourn.analytics.service import get_close_times
from sojourn.functions.changes import has_issue_and_time, project
from sojourn.functions.times import format_month, month_of
from sojourn.helpdesk import Helpdesk

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

_SOURCE_COLUMNS = {"issue": "issue_key", "author": "author_login"}


def estimate_quantiles(stays: DataFrame) -> DataFrame:
    """Estimate monthly and overall quantiles per status. Only mergeable sketches are shuffled."""
    quantiles = F.percentile_approx(
        "work_seconds",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    durations = filter_known_status(stays).select(
        "status", month_of("ended").alias("month"), "work_seconds"
    )
    estimates = durations.groupingSets(
        [["status", "month"], ["status"]], "status", "month"
    ).agg(F.count("*").alias("n_periods"), quantiles.alias("quantiles"))
    return estimates.select(
        "status",
        F.coalesce(format_month("month"), F.lit(ALL)).alias("report_month"),
        "n_periods",
        *(
            F.get("quantiles", index).alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time quantiles of working time per status, without sorting the history."""
    return estimate_quantiles(Helpdesk(spark, data_dir).stays().rows())


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of ``column``. Values are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )


def estimate_rolling_distinct_counts(log: DataFrame, window_days: int) -> DataFrame:
    """Estimate rolling distinct counts by building daily sketches once and merging them for each window."""
    daily_sketches = (
        log.filter(has_issue_and_time())
        .groupBy(project(), F.to_date("stop_time").alias("day"))
        .agg(
            F.count("*").alias("n"),
            _distinct_sketch("issue_key").alias("issues"),
            _distinct_sketch("author_login").alias("people"),
        )
    )
    exploded = daily_sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    rolling_counts = exploded.groupBy(
        "project", F.date_add("day", "days_later").alias("cal_date")
    ).agg(
        F.expr("max(n) FILTER (WHERE days_later = 0)").alias("n_changes"),
        F.hll_sketch_estimate(F.hll_union_agg("issues")).alias("active_issues"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("active_people"),
    )
    return rolling_counts.filter("n_changes IS NOT NULL")


def approx_active_issues(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Estimate distinct active issues and people per project and day over the trailing ``window_days`` days."""
    return estimate_rolling_distinct_counts(Helpdesk(spark, data_dir).log, window_days)


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values that make up at least ``min_support`` of the non-null rows in ``column``, with their counts.

    The first pass finds heavy-hitter candidates with a fixed number of counters and has no false negatives. The
    second counts only those candidates, so neither pass shuffles the long tail of rare values.
    """
    non_null_values = df.select(F.col(column).alias("value")).dropna()
    candidates = non_null_values.freqItems(["value"], min_support / 2).first()[0]
    counts = non_null_values.groupBy(
        F.when(F.col("value").isin(candidates), F.col("value")).alias("source_value")
    ).count()
    counts_with_total = counts.select(
        "source_value",
        counts.agg(F.sum("count")).scalar().alias("n_total"),
        F.col("count").alias("estimated_changes"),
    )
    return counts_with_total.filter(
        F.isnotnull("source_value")
        & (F.expr("estimated_changes / n_total") >= min_support)
    )


def approx_runaway_sources(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Detect looping issues and automation accounts that produce a disproportionate share of all status changes."""
    log = Helpdesk(spark, data_dir).log
    heavy_hitter_dfs = (
        find_frequent_values(log, column, min_support).select(
            F.lit(kind).alias("source_kind"), "*"
        )
        for kind, column in _SOURCE_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, heavy_hitter_dfs)


def stratified_sample(
    closed_issues: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` issues per project and month by lowest key hash, limiting before the shuffle."""
    stratum_keys = ["project", "report_month"]
    issues = closed_issues.select(
        "issue_key", project(), month_of("last_closed").alias("report_month")
    )
    hash_rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(
            F.xxhash64(F.lit(seed), "issue_key"), "issue_key"
        )
    )
    stratum_sizes = issues.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sampled = (
        issues.withColumn("lot", hash_rank)
        .filter(F.col("lot") <= sample_size)
        .join(stratum_sizes, stratum_keys)
    )
    return sampled.select(
        *issues.columns,
        "stratum_size",
        F.expr(f"stratum_size / least(stratum_size, {sample_size})").alias("weight"),
    )


def closed_issue_review_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw an unbiased, reproducible sample of closed issues per project and month for manual quality review."""
    helpdesk = Helpdesk(spark, data_dir)
    return stratified_sample(
        get_close_times(helpdesk.log, helpdesk.workflow), sample_size, seed
    )
