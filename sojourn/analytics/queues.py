"""Queue fairness metrics: FIFO violations, where an issue is answered before older ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.analytics.service import compute_lead_times
from sojourn.functions.changes import project
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import as_global_group, running_sum, split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

_DIGIT_BITS = 4


def count_ahead_in_both(ranked: DataFrame) -> DataFrame:
    """Add ``ahead``, the number of rows that precede each row in both 1-based rankings, ``arrival`` and ``service``.

    Service ranks are ordered by their most significant differing digit. This allows one radix pass per digit, in
    arrival order, over groups of rows with the same higher digits, which avoids a pairwise self-join.
    """
    counts, metrics = materialize_with_metrics(
        ranked.withColumn("ahead", F.expr("0L")), rows=F.count("*")
    )
    for shift in range(0, metrics["rows"].bit_length(), _DIGIT_BITS):
        digit = (
            F.shiftright("service", shift).bitwiseAND(2**_DIGIT_BITS - 1).cast("int")
        )
        lower_digit_counts = {
            f"below_{value}": running_sum(digit < value)
            for value in range(1, 2**_DIGIT_BITS)
        }
        with_prefix = counts.withColumn(
            "higher_digits", F.shiftright("service", shift + _DIGIT_BITS)
        )
        max_group_size = min(metrics["rows"], 2 ** (shift + _DIGIT_BITS))
        scanned = split(
            with_prefix, ["higher_digits"], ["arrival"], max_group_size
        ).scan(**lower_digit_counts)
        total_ahead = F.col("ahead") + F.zeroifnull(
            F.get(F.array(*lower_digit_counts), digit - 1)
        )
        previous_counts = counts
        counts = materialize(
            scanned.rows().withColumn("ahead", total_ahead).select(counts.columns)
        )
        delete_materialized(previous_counts)
    return counts


def add_overtaking_counts(issues: DataFrame) -> DataFrame:
    """Add ``n_overtaken_by`` and ``n_overtakes`` by comparing ``created`` and ``first_response`` order in each queue.

    Each timestamp is the other's tiebreaker, so ties never count as overtaking. Both rankings sort by queue
    (``project``, ``priority``) first, so queues do not affect each other.
    """
    queue_keys = ["project", "priority"]
    response_order = [F.isnull("first_response"), "first_response"]
    orderings = {
        "arrival": [*queue_keys, "created", *response_order],
        "service": [*queue_keys, *response_order, "created"],
    }
    ranked = issues
    for rank_col, sort_keys in orderings.items():
        ranked = (
            as_global_group(materialize(ranked), [*sort_keys, "issue_key"])
            .scan(**{rank_col: running_sum(F.lit(1))})
            .rows()
        )
    return count_ahead_in_both(ranked).selectExpr(
        *issues.columns,
        "service - 1 - ahead AS n_overtaken_by",
        "arrival - 1 - ahead AS n_overtakes",
    )


def queue_overtaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each issue, count the newer issues answered before it and the older issues answered after it.

    Issues are compared within the same project and priority. Unanswered issues rank after all answered ones. Issues
    with no creation time, or with a response before their creation time, are excluded.
    """
    helpdesk = Helpdesk(spark, data_dir)
    lead_times = compute_lead_times(
        helpdesk.moves(), helpdesk.creations, helpdesk.calendar, helpdesk.workflow
    )
    valid_issues = lead_times.filter(
        "created <= coalesce(first_response, created)"
    ).join(helpdesk.register, "issue_key", "left")
    priority = F.coalesce("priority", F.lit("(none)")).alias("priority")
    return add_overtaking_counts(
        valid_issues.select(
            "issue_key", project(), priority, "created", "first_response"
        )
    )
