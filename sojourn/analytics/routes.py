"""Process mining: transition frequencies, workflow variants and anomalous issue histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.changes import project
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import SkewedGroups, as_global_group, running_sum
from sojourn.runtime import broadcast_if_small, materialize, materialize_with_metrics

ROUTE_SEPARATOR = " > "


def _count_issue_transitions(moves: DataFrame) -> DataFrame:
    """Count rows by issue, transition and author. ``is_first`` flags exactly one row per issue and transition."""
    group_keys = ["issue_key", "from_status", "to_status"]
    counts = (
        moves.dropna(subset=["from_status", "to_status"])
        .groupBy(*group_keys, "author_login")
        .count()
    )
    return counts.withColumn(
        "is_first",
        F.row_number().over(Window.partitionBy(*group_keys).orderBy("author_login"))
        == 1,
    )


def compute_transition_frequencies(moves: SkewedGroups) -> DataFrame:
    """Count transitions between non-null statuses per project. Issue counts reuse the existing partitioning."""
    transition_counts = (
        moves.transform(_count_issue_transitions)
        .rows()
        .groupBy(project(), "from_status", "to_status")
        .agg(
            F.sum("count").alias("n_moves"),
            F.count_if("is_first").alias("n_issues"),
            F.count_distinct("author_login").alias("n_authors"),
        )
    )
    outgoing_total = F.sum("n_moves").over(Window.partitionBy("project", "from_status"))
    return transition_counts.withColumn(
        "probability", F.col("n_moves") / outgoing_total
    )


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and probabilities for each project."""
    return compute_transition_frequencies(Helpdesk(spark, data_dir).moves())


def _issue_routes(moves: DataFrame) -> DataFrame:
    """Build each issue's route. The collected list has one entry per visited status, however often the issue looped."""
    visits = (
        moves.filter("to_status IS NOT NULL")
        .groupBy("issue_key", "to_status")
        .agg(
            F.min(F.struct("stop_time", "seq")).alias("first_entry"),
            F.count("*").alias("n_entries"),
        )
    )
    ordered_statuses = F.sort_array(
        F.collect_list(F.struct("first_entry", "to_status"))
    )["to_status"]
    return visits.groupBy("issue_key").agg(
        F.array_join(ordered_statuses, ROUTE_SEPARATOR).alias("route"),
        (F.max("n_entries") > 1).alias("loops"),
        F.sum("n_entries").alias("n_moves"),
    )


def rank_routes(moves: SkewedGroups) -> DataFrame:
    """Rank routes by issue count, with the cumulative share of issues covered at each rank."""
    route_counts = (
        moves.transform(_issue_routes)
        .rows()
        .groupBy("route")
        .agg(
            F.count("*").alias("n_issues"),
            F.count_if("loops").alias("n_looping"),
            F.sum("n_moves").alias("n_moves"),
        )
    )
    routes, metrics = materialize_with_metrics(route_counts, issues=F.sum("n_issues"))
    ranked = as_global_group(routes, [-F.col("n_issues"), "route"]).scan(
        route_rank=running_sum(F.lit(1)), coverage=running_sum("n_issues")
    )
    return ranked.rows().withColumn(
        "coverage", F.col("coverage") / F.lit(metrics["issues"])
    )


def workflow_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issues by route (visited statuses in order of first entry) and rank the routes by frequency."""
    return rank_routes(Helpdesk(spark, data_dir).moves())


def compute_surprisal_scores(log: DataFrame) -> DataFrame:
    """Compute the mean surprisal of each issue's distinct transitions, using Laplace (add-one) smoothing."""
    transition_keys = ["from_status", "to_status"]
    transitions = log.select("issue_key", *transition_keys).dropna().distinct()
    counts = materialize(
        transitions.groupBy(*transition_keys).agg(F.count("*").alias("n"))
    )
    n_statuses = counts.agg(F.count_distinct("to_status")).scalar()
    counts_with_total = counts.withColumn(
        "departures", F.sum("n").over(Window.partitionBy("from_status"))
    )
    model = counts_with_total.select(
        *transition_keys,
        ((F.col("n") + 1) / (F.col("departures") + n_statuses)).alias("probability"),
    )

    scored = (
        transitions.join(broadcast_if_small(model), transition_keys)
        .groupBy("issue_key")
        .agg(
            F.count("*").alias("n_steps"),
            F.avg(-F.ln("probability")).alias("surprise"),
            F.min(F.struct("probability", *transition_keys)).alias("rarest"),
        )
    )
    return scored.selectExpr(
        "issue_key",
        "n_steps",
        "surprise",
        "rarest.from_status AS rarest_from",
        "rarest.to_status AS rarest_to",
    )


def unusual_issue_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a transition probability model and score each issue by how anomalous its transitions are."""
    return compute_surprisal_scores(Helpdesk(spark, data_dir).log)
