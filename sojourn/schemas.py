"""Explicit Spark DDL schemas for all inputs. Schema inference is never used."""

# The columns that describe a status change. Log rows that match on all six are duplicates.
CHANGE_COLUMNS = (
    "issue_key",
    "stop_time",
    "author_login",
    "person_name",
    "from_status",
    "to_status",
)

# The key excludes the author columns, so it stays stable when an author is corrected or renamed.
CHANGE_KEY_COLUMNS = ("issue_key", "stop_time", "from_status", "to_status")

CUSTOM_FIELDS = tuple(f"customfield_{number}" for number in range(1, 8))

CHANGES = (
    "issue_key STRING, stop_time TIMESTAMP_NTZ, author_login STRING, person_name STRING, "
    "from_status STRING, to_status STRING"
)
STATUS_LOG = f"seq BIGINT, {CHANGES}"
ISSUE_CREATIONS = "issue_key STRING, create_date TIMESTAMP_NTZ"
ISSUE_REGISTER = "issue_key STRING, component STRING, priority STRING"
STATUS_CLASSES = "status STRING, minstr_stat STRING, work_stat STRING"
CALENDAR_OVERRIDES = "cal_date DATE, is_working BOOLEAN"
STAGING_LINES = "line_id BIGINT, file_id BIGINT, line_text STRING"
SEARCH_RESPONSES = "response_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING"

_NAMED_STRUCT = "STRUCT<name: STRING>"
_PERSON_STRUCT = "STRUCT<key: STRING, displayName: STRING>"
_ITEM_STRUCT = "STRUCT<field: STRING, fromString: STRING, toString: STRING>"
_HISTORY_STRUCT = (
    f"STRUCT<created: STRING, author: {_PERSON_STRUCT}, items: ARRAY<{_ITEM_STRUCT}>>"
)
_CUSTOM_FIELDS_DDL = ", ".join(f"{name}: STRING" for name in CUSTOM_FIELDS)

# The issue schema with the tracker's JSON field names. Stored tables use the same structure with lowercase names.
JSON_FIELDS = (
    f"STRUCT<created: STRING, resolutiondate: STRING, status: {_NAMED_STRUCT}, summary: STRING, reporter: {_PERSON_STRUCT}, "
    f"components: ARRAY<{_NAMED_STRUCT}>, issuetype: {_NAMED_STRUCT}, priority: {_NAMED_STRUCT}, labels: ARRAY<STRING>, "
    f"description: STRING, {_CUSTOM_FIELDS_DDL}>"
)
JSON_CHANGELOG = f"STRUCT<histories: ARRAY<{_HISTORY_STRUCT}>>"
JSON_ISSUE = f"key STRING, fields {JSON_FIELDS}, changelog {JSON_CHANGELOG}"

STORED_FIELDS = JSON_FIELDS.lower()
STORED_CHANGELOG = JSON_CHANGELOG.lower()
TRACKER_ISSUES = (
    f"issue_key STRING, fields {STORED_FIELDS}, changelog {STORED_CHANGELOG}"
)

# The fields requested in a tracker search, and those available only in the tracker's source table.
REQUESTED_FIELDS = (
    "created",
    "resolutiondate",
    "status",
    "summary",
    "reporter",
    "components",
    *CUSTOM_FIELDS,
)
UNREQUESTED_FIELDS = ("issuetype", "priority", "labels", "description")
