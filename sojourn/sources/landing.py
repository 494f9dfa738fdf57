"""The landing zone: splittable JSON Lines files with one issue per line, using the tracker's field names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.schemas import (
    JSON_CHANGELOG,
    JSON_FIELDS,
    JSON_ISSUE,
    STORED_CHANGELOG,
    STORED_FIELDS,
    TRACKER_ISSUES,
)


def append_to_landing(issues: DataFrame, path: str) -> None:
    """Append nested issues to the landing zone, omitting missing and null fields."""
    json_issues = issues.to(StructType.fromDDL(TRACKER_ISSUES)).select(
        F.col("issue_key").alias("key"),
        F.col("fields").cast(JSON_FIELDS),
        F.col("changelog").cast(JSON_CHANGELOG),
    )
    json_issues.write.mode("append").json(path, ignoreNullFields=True)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read issues from the landing zone and cast them to the stored schema. A malformed line fails the read."""
    return spark.read.json(path, schema=JSON_ISSUE, mode="FAILFAST").select(
        F.col("key").alias("issue_key"),
        F.col("fields").cast(STORED_FIELDS),
        F.col("changelog").cast(STORED_CHANGELOG),
    )
