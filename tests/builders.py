"""Builders for small helpdesk test datasets. All keys, names and logins in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn import schemas

NEW = "Новая"
WORKING = "В работе"
WAITING = "Ждём ответа"
DONE = "Выполнено"
RETURNED = "Возвращено"
CLOSED = "Закрыто"

TABLE_SCHEMAS = {
    "status_log": schemas.STATUS_LOG,
    "issue_creations": schemas.ISSUE_CREATIONS,
    "tracker_issues": schemas.TRACKER_ISSUES,
    "search_responses": schemas.SEARCH_RESPONSES,
    "transition_lines": schemas.STAGING_LINES,
    "creation_lines": schemas.STAGING_LINES,
    "status_classes": schemas.STATUS_CLASSES,
    "calendar_overrides": schemas.CALENDAR_OVERRIDES,
    "issue_register": schemas.ISSUE_REGISTER,
    "branch_log": schemas.STATUS_LOG,
    "branch_creations": schemas.ISSUE_CREATIONS,
}


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def make_arrow_table(rows: list, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or ["*"])).collect()]


def write_helpdesk(data_dir: Path, **tables: list | None) -> str:
    """Write the given tables as Parquet, defaulting the rest to empty. Pass ``None`` to omit a table."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        if (
            tables.get(name, []) is not None
            and not (data_dir / f"{name}.parquet").is_dir()
        ):
            pq.write_table(
                make_arrow_table(tables.get(name, []), ddl),
                data_dir / f"{name}.parquet",
            )
    return str(data_dir)


def add_file(data_dir: Path, table: str, rows: list) -> None:
    """Append a Parquet part file to a table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def change(
    seq: int,
    key: str | None,
    timestamp: str | None,
    from_status: str | None,
    to_status: str | None,
    login: str | None = "u1",
) -> tuple:
    return (
        seq,
        key,
        at(timestamp),
        login,
        login and login.upper(),
        from_status,
        to_status,
    )


def make_edit(timestamp: str | None, *items: tuple, login: str | None = "u1") -> dict:
    """Build a changelog history entry. Each item is a (field, old value, new value) tuple."""
    return {
        "created": timestamp,
        "author": login and {"key": login, "displayname": login.upper()},
        "items": [
            dict(zip(("field", "fromstring", "tostring"), item)) for item in items
        ],
    }


def issue(key: str | None, *edits: dict, **fields: object) -> tuple:
    return key, {"issuetype": {"name": "Task"}, **fields}, {"histories": list(edits)}


def document(*issues: tuple, total: int | None = None) -> str:
    """Serialize issues as a tracker response: indented JSON with camelCase keys and only the requested fields."""
    payloads = [
        {
            "key": key,
            "fields": fields
            and {
                name: value
                for name, value in fields.items()
                if name in schemas.REQUESTED_FIELDS
            },
            "changelog": changelog,
        }
        for key, fields, changelog in issues
    ]
    text = json.dumps(
        {"total": len(payloads) if total is None else total, "issues": payloads},
        indent=2,
        ensure_ascii=False,
    )
    for name in ("displayName", "fromString", "toString"):
        text = text.replace(f'"{name.lower()}":', f'"{name}":')
    return text + "\n"


def record(*fields: object) -> str:
    """Format fields as one CSV record of a staging file."""
    texts = (
        value.isoformat() + "+0300" if isinstance(value, datetime) else value
        for value in fields
    )
    return ",".join(
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in texts
    )
