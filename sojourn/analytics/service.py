"""SLA metrics: milestones, due dates, working-time budgets and time to close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.config import DEFAULT_AS_OF, Workflow
from sojourn.functions.changes import (
    enters_status,
    has_issue_and_time,
    is_return,
    leaves_status,
    project,
    transition_label,
)
from sojourn.functions.times import midnight, month_of, round_to_second
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import SkewedGroups, running_sum, split
from sojourn.operators.periods import get_earliest_creations
from sojourn.runtime import broadcast_if_small

RESPONSE_SECONDS = 4 * 3600
RESOLUTION_SECONDS = 27 * 3600


def get_close_times(changelog: DataFrame, workflow: Workflow = Workflow()) -> DataFrame:
    """Return the unrounded ``first_closed`` and ``last_closed`` times for each issue that was ever closed."""
    return (
        changelog.filter(has_issue_and_time() & enters_status(workflow.closed))
        .groupBy("issue_key")
        .agg(
            F.min("stop_time").alias("first_closed"),
            F.max("stop_time").alias("last_closed"),
        )
    )


def compute_lead_times(
    transitions: SkewedGroups,
    creations: DataFrame,
    calendar: WorkCalendar,
    workflow: Workflow = Workflow(),
) -> DataFrame:
    """Compute milestones and lead times for each issue that has a transition or a creation time."""
    transition_time = F.col("stop_time")
    milestones = {
        "first_response": F.min(F.when(~enters_status(workflow.new), transition_time)),
        "first_done": F.min(F.when(enters_status(workflow.done), transition_time)),
        "last_closed": F.max(F.when(enters_status(workflow.closed), transition_time)),
    }
    counts = {
        "n_returns": F.count_if(is_return(workflow)),
        "n_reopens": F.count_if(leaves_status(workflow.closed)),
    }
    aggregates = [value.alias(name) for name, value in (milestones | counts).items()]
    transition_stats = transitions.transform(
        lambda df: df.groupBy("issue_key").agg(*aggregates)
    ).rows()
    issues = transition_stats.join(
        get_earliest_creations(creations), "issue_key", "full"
    ).select(
        "issue_key",
        round_to_second("create_date").alias("created"),
        *(round_to_second(name).alias(name) for name in milestones),
        *(F.zeroifnull(name).alias(name) for name in counts),
    )
    return issues.withColumns(
        {
            "response_seconds": calendar.between("created", "first_response"),
            "lead_seconds": calendar.between("created", "last_closed"),
        }
    )


def issue_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each issue's milestones, return and reopen counts, and working time to first response and last close."""
    helpdesk = Helpdesk(spark, data_dir)
    return compute_lead_times(
        helpdesk.moves(), helpdesk.creations, helpdesk.calendar, helpdesk.workflow
    )


def compute_due_dates(
    creations: DataFrame, calendar: WorkCalendar, **sla_targets: int
) -> DataFrame:
    """Return each issue's creation time and one due date column per SLA target, given in working seconds."""
    created = get_earliest_creations(creations).select(
        "issue_key", round_to_second("create_date").alias("created")
    )
    return created.withColumns(
        {
            name: calendar.add("created", seconds)
            for name, seconds in sla_targets.items()
        }
    )


def working_time_due_dates(
    spark: SparkSession,
    data_dir: str,
    response_seconds: int = RESPONSE_SECONDS,
    resolution_seconds: int = RESOLUTION_SECONDS,
) -> DataFrame:
    """Compute each issue's response and resolution due dates by adding working time to its creation time."""
    helpdesk = Helpdesk(spark, data_dir)
    return compute_due_dates(
        helpdesk.creations,
        helpdesk.calendar,
        respond_by=response_seconds,
        resolve_by=resolution_seconds,
    )


def filter_sla_intervals(
    intervals: SkewedGroups, status_classes: DataFrame
) -> SkewedGroups:
    """Keep the status intervals that count towards the SLA: those whose label has a ``counted`` status class row."""
    labels = broadcast_if_small(
        status_classes.filter("minstr_stat = 'counted'").select(
            F.col("status").alias("label")
        )
    )
    return intervals.transform(
        lambda df: df.join(labels, transition_label() == F.col("label"), "left_semi")
    )


def find_sla_breaches(
    sla_intervals: SkewedGroups, calendar: WorkCalendar, budget_seconds: int
) -> DataFrame:
    """Return one row per issue whose SLA time reaches the budget, with the breaching interval and breach time."""
    remaining_budget = F.expr(f"{budget_seconds} - (used - work_seconds)").alias("left")
    breach_interval = F.when(
        F.expr(f"used - work_seconds < {budget_seconds}"),
        F.struct("seq", "from_status", "started", remaining_budget),
    )

    def aggregate_breaches(df: DataFrame) -> DataFrame:
        over_budget = df.filter(F.col("used") >= budget_seconds)
        return over_budget.groupBy("issue_key").agg(
            F.max("used").alias("counted_seconds"),
            F.max(breach_interval).alias("crossing"),
        )

    breached = (
        sla_intervals.scan(used=running_sum("work_seconds"))
        .transform(aggregate_breaches)
        .rows()
    )
    return breached.select(
        "issue_key",
        "counted_seconds",
        "crossing.seq",
        F.col("crossing.from_status").alias("status"),
        calendar.add("crossing.started", F.col("crossing.left")).alias("breach_time"),
    )


def service_budget_breaches(
    spark: SparkSession, data_dir: str, budget_seconds: int = RESOLUTION_SECONDS
) -> DataFrame:
    """Find the exact time at which an issue exhausted its working-time budget. Excluded statuses pause the SLA."""
    helpdesk = Helpdesk(spark, data_dir)
    return find_sla_breaches(
        filter_sla_intervals(helpdesk.stays(), helpdesk.classes),
        helpdesk.calendar,
        budget_seconds,
    )


def compliance(
    sla_intervals: SkewedGroups, close_times: DataFrame, budget_seconds: int
) -> DataFrame:
    """Compute the fraction of issues whose SLA time is under budget, by project and month of last close."""
    sla_totals = sla_intervals.transform(
        lambda df: df.groupBy("issue_key").agg(F.sum("work_seconds").alias("used"))
    ).rows()
    monthly_stats = (
        close_times.join(
            sla_totals.filter(F.col("used") >= budget_seconds), "issue_key", "left"
        )
        .groupBy(project(), month_of("last_closed").alias("report_month"))
        .agg(F.count("*").alias("n_closed"), F.count("used").alias("n_breached"))
        .withColumn("compliance", F.expr("(n_closed - n_breached) / n_closed"))
    )
    month_number = F.expr("year(report_month) * 12 + month(report_month)")
    previous_month_window = (
        Window.partitionBy("project").orderBy(month_number).rangeBetween(-1, -1)
    )
    return monthly_stats.withColumn(
        "previous_compliance", F.max("compliance").over(previous_month_window)
    )


def monthly_service_compliance(
    spark: SparkSession, data_dir: str, budget_seconds: int = RESOLUTION_SECONDS
) -> DataFrame:
    """Report the SLA compliance rate of closed issues by project and month, with the previous month's rate."""
    helpdesk = Helpdesk(spark, data_dir)
    return compliance(
        filter_sla_intervals(helpdesk.stays(), helpdesk.classes),
        get_close_times(helpdesk.log, helpdesk.workflow),
        budget_seconds,
    )


def estimate_survival_curves(
    changelog: DataFrame,
    creations: DataFrame,
    as_of: date,
    workflow: Workflow = Workflow(),
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per project. Windows run over one row per age in days, not per issue."""
    cutoff = midnight(as_of)
    opened = get_earliest_creations(creations).filter(F.col("create_date") < cutoff)
    close_events = changelog.filter(
        has_issue_and_time()
        & enters_status(workflow.closed)
        & (F.col("stop_time") < cutoff)
    )
    first_close_time = F.expr(
        "min(stop_time) FILTER (WHERE stop_time >= create_date) AS closed_at"
    )
    with_create_date = split(close_events, ["issue_key"]).lookup(opened, "inner")
    closed = with_create_date.transform(
        lambda df: df.groupBy("issue_key").agg(first_close_time)
    )
    age = F.datediff(
        F.to_date(F.coalesce("closed_at", cutoff)), F.to_date("create_date")
    ).cast("long")
    counts_by_age = (
        opened.join(closed.rows(), "issue_key", "left")
        .groupBy(project(), age.alias("age_days"))
        .agg(
            F.count("closed_at").alias("n_closed"),
            F.count_if(F.isnull("closed_at")).alias("n_censored"),
        )
    )

    project_window = Window.partitionBy("project")
    at_risk = F.sum(F.expr("n_closed + n_censored")).over(
        project_window.orderBy(F.desc("age_days"))
    )
    survival = F.product(F.expr("1 - n_closed / n_at_risk")).over(
        project_window.orderBy("age_days")
    )
    risk_table = counts_by_age.select(
        "project", "age_days", at_risk.alias("n_at_risk"), "n_closed", "n_censored"
    )
    return risk_table.withColumn("survival", survival)


def time_to_close_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the fraction of issues not yet closed by project and age in days, treating open issues as censored."""
    helpdesk = Helpdesk(spark, data_dir)
    return estimate_survival_curves(
        helpdesk.log, helpdesk.creations, as_of, helpdesk.workflow
    )
