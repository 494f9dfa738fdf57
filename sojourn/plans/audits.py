"""Data quality checks to run before relying on a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.changes import has_issue_and_time, transition_label
from sojourn.functions.times import interval_since_origin
from sojourn.helpdesk import Helpdesk
from sojourn.operators import changelog
from sojourn.operators.groups import after, running_min, split
from sojourn.operators.periods import deduplicate_changes, get_earliest_creations
from sojourn.runtime import materialize
from sojourn.schemas import CHANGE_COLUMNS, CHANGE_KEY_COLUMNS
from sojourn.sources.staging import CREATIONS, TRANSITIONS, find_bad_records
from sojourn.sources.workspace import Workspace


def staging_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each delivered record that causes its file to be rejected, with the reason and blocked record count."""
    desk = Helpdesk(spark, data_dir)
    transitions = desk.transition_lines.drop("file_name").withColumn(
        "feed", F.lit(TRANSITIONS.name)
    )
    creations = desk.creation_lines.drop("file_name").withColumn(
        "feed", F.lit(CREATIONS.name)
    )

    bad_records = materialize(
        find_bad_records(transitions, TRANSITIONS).unionByName(
            find_bad_records(creations, CREATIONS)
        )
    )
    record_counts = (
        transitions.unionByName(creations)
        .groupBy("feed", "file_id")
        .agg(F.count("*").alias("records_blocked"))
    )
    rejects = (
        split(bad_records, ["feed", "file_id"]).lookup(record_counts, "inner").rows()
    )
    return Workspace(spark, output_dir).replace_table(
        "staging_rejects",
        rejects.select(
            "feed", "line_id", "file_id", "reason", "records_blocked", "line_text"
        ),
    )


def validate_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return document and issue counts and a ``verdict`` for each response. A document may span several rows."""
    document_metadata = materialize(
        parsed_responses.select(
            "*", F.posexplode_outer("documents").alias("position", "document")
        ).selectExpr(
            "response_id",
            "document_no + position AS document_no",
            "document.total",
            "document.issues.key AS keys",
            "unread_text IS NOT NULL AS is_broken",
        )
    )
    document_stats = document_metadata.groupBy("response_id", "document_no").agg(
        F.expr("max(total) AS total"),
        F.expr("sum(array_size(keys)) AS n_sent"),
        F.expr("any(is_broken) AS is_broken"),
    )
    response_stats = document_stats.groupBy("response_id").agg(
        F.expr("count(document_no) AS n_documents"),
        F.expr("count(document_no) - count(n_sent) AS n_errors"),
        F.expr("coalesce(sum(n_sent), 0) AS n_issues"),
        F.expr("sum(greatest(total - n_sent, 0)) AS n_unsent"),
        F.expr("any(is_broken) AS is_broken"),
    )
    issue_keys = document_metadata.select(
        "response_id", F.explode_outer("keys").alias("key")
    )
    key_counts = issue_keys.groupBy("response_id").agg(
        F.count_distinct("key").alias("n_keys")
    )
    verdict = (
        F.when(F.col("is_broken"), "broken")
        .when(F.col("n_documents") == 0, "empty")
        .when(F.col("n_errors") > 0, "error")
        .when(F.col("n_unsent") > 0, "incomplete")
        .otherwise("ok")
    )
    return response_stats.join(key_counts, "response_id").select(
        "response_id",
        "n_documents",
        "n_errors",
        "n_issues",
        "n_keys",
        "n_unsent",
        verdict.alias("verdict"),
    )


def audit_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved response for truncated JSON, tracker errors and missing search results."""
    return validate_responses(Helpdesk(spark, data_dir).parsed_responses)


def _find_rule_violations(df: DataFrame, **rules: Column) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(
        "seq", F.explode(violated_rules).alias("rule_name"), "issue_key"
    ).filter("rule_name IS NOT NULL")


def _find_duplicates(log: DataFrame) -> DataFrame:
    """Return duplicate rows, excluding each first occurrence. Joining on ``seq`` avoids skew from the duplicates."""
    first_seqs = (
        log.groupBy(*CHANGE_COLUMNS).agg(F.min("seq").alias("seq")).select("seq")
    )
    return log.join(first_seqs, "seq", "left_anti").select(
        "seq", F.lit("repeat").alias("rule_name"), "issue_key"
    )


def _find_sequence_violations(log: DataFrame, creations: DataFrame) -> DataFrame:
    """Check each issue's history newest first, so one pass can compare a row with later rows and the previous one."""
    newest_first = split(
        log.filter(has_issue_and_time()),
        ["issue_key"],
        [-interval_since_origin("stop_time"), F.bitwise_not("seq")],
    )
    windowed = deduplicate_changes(newest_first).scan(
        first_arrival=running_min("seq"), previous=after(F.struct("to_status"))
    )
    return _find_rule_violations(
        windowed.lookup(get_earliest_creations(creations)).rows(),
        late=F.expr("first_arrival < seq"),
        chain_break=F.expr("previous.to_status <> from_status"),
        no_creation=F.isnull("create_date"),
        before_creation=F.expr("create_date - stop_time > INTERVAL 1 SECOND"),
    )


def find_log_violations(log: DataFrame, creations: DataFrame) -> DataFrame:
    """Return one row per log row and violated rule."""
    null_violations = _find_rule_violations(
        log,
        missing_key=F.isnull("issue_key"),
        missing_time=F.isnull("stop_time"),
        missing_status=F.expr("from_status IS NULL OR to_status IS NULL"),
    )
    return null_violations.unionByName(_find_duplicates(log)).unionByName(
        _find_sequence_violations(log, creations)
    )


def audit_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the log rows that would distort time in status.

    All rows are checked for ``missing_key``, ``missing_time``, ``missing_status`` and ``repeat`` (duplicate).
    Deduplicated rows with an issue key and a timestamp are also checked for:

    - ``late``: a later change to the same issue arrived first.
    - ``chain_break``: ``from_status`` differs from the previous change's ``to_status``.
    - ``no_creation``: the issue has no creation time.
    - ``before_creation``: the change precedes the creation time by more than the rounding tolerance.
    """
    desk = Helpdesk(spark, data_dir)
    return find_log_violations(desk.log, desk.creations)


def compute_class_coverage(log: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row per transition label in the log or class table, with counts from both and a ``finding``."""
    log_stats = log.groupBy(transition_label().alias("status")).agg(
        F.count("*").alias("n_log_rows"),
        F.count_distinct("issue_key").alias("n_issues"),
        F.max("stop_time").alias("last_seen"),
    )
    attributes = F.struct("minstr_stat", "work_stat")
    class_stats = classes.groupBy("status").agg(
        F.count("*").alias("n_class_rows"),
        (F.min(attributes) != F.max(attributes)).alias("rows_differ"),
    )
    finding = (
        F.when(F.col("n_class_rows") == 0, "unmapped")
        .when(F.col("n_log_rows") == 0, "unused")
        .when(F.col("rows_differ"), "conflicting")
        .when(F.col("n_class_rows") > 1, "repeated")
        .otherwise("ok")
    )
    labels = (
        log_stats.join(class_stats, "status", "full")
        .filter("status IS NOT NULL")
        .fillna(0)
    )
    return labels.withColumn("finding", finding).drop("rows_differ")


def status_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which transition labels the report would silently drop or duplicate when joining the class table."""
    desk = Helpdesk(spark, data_dir)
    return compute_class_coverage(desk.log, desk.classes)


def compare_with_tracker(log: DataFrame, issues: DataFrame) -> DataFrame:
    """For each tracker issue, count the distinct changes found in the log only, the tracker only, and both."""
    combined = log.select(*CHANGE_KEY_COLUMNS, F.lit(True).alias("logged")).unionByName(
        changelog.transitions(issues).select(
            *CHANGE_KEY_COLUMNS, F.lit(False).alias("logged")
        )
    )
    changes = (
        combined.filter(has_issue_and_time())
        .groupBy(*CHANGE_KEY_COLUMNS)
        .agg(
            F.bool_or("logged").alias("in_log"),
            F.bool_or(~F.col("logged")).alias("in_tracker"),
        )
    )
    counts = changes.groupBy("issue_key").agg(
        F.expr("count_if(in_log AND in_tracker)").alias("n_both"),
        F.expr("count_if(NOT in_log)").alias("n_tracker_only"),
        F.expr("count_if(NOT in_tracker)").alias("n_log_only"),
        F.expr("min(stop_time) FILTER (WHERE in_log <> in_tracker)").alias(
            "first_difference"
        ),
    )
    return issues.select("issue_key").join(counts, "issue_key", "left").fillna(0)


def reconcile_log_with_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the tracker's changelogs to find issues that need to be downloaded again."""
    desk = Helpdesk(spark, data_dir)
    return compare_with_tracker(desk.log, desk.issues)
