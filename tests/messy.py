"""Synthetic helpdesk data with frequent edge cases: nulls, duplicates, ties, boundary timestamps and corrupt files."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.builders import (
    CLOSED,
    DONE,
    NEW,
    RETURNED,
    WAITING,
    WORKING,
    at,
    document,
    make_edit,
    record,
)

KEYS = [
    f"{project}-{number}"
    for project in ("DESK", "CARE", "LAB")
    for number in range(1, 16)
]
EDGE_CASE_KEYS = [
    None,
    "",
    "-7",
    "NOHYPHEN",
    "desk-1",
    "DESK-1 ",
    "DESK-\uff01",
    "DESK-\U0001f600",
]
STATUSES = [
    NEW,
    NEW,
    WORKING,
    WORKING,
    WAITING,
    DONE,
    DONE,
    RETURNED,
    CLOSED,
    CLOSED,
    None,
    "",
    "новая",
]
LOGINS = ["u1", "u1", "u1", "u2", "u3", "u4", "", "robot.mail", "robotic", None]

# Fictional names with characters that are problematic for CSV, JSON or Windows-1251.
NAMES = [
    "Анна",
    "Анна",
    None,
    "",
    " Борис ",
    'Вера "В", L2',
    "a;b",
    "c:\\d\\",
    "two\nlines",
    "cr\r\nlf",
    '}\n{"',
    "Zoë",
    "…№ё",
]

# Business-hour and month boundaries, non-working days, a working Saturday and a daylight-saving gap.
BASE_TIMESTAMPS = [
    at("2022-12-30 18:00"),
    at("2023-02-01 00:00"),
    at("2023-03-12 02:30"),
    at("2023-04-01 00:00"),
    at("2023-04-03 09:00"),
    at("2023-04-03 12:00"),
    at("2023-04-10 12:00"),
    at("2023-04-11 10:00"),
    at("2023-04-15 17:00"),
    at("2023-05-01 00:00"),
    at("2023-05-08 00:00"),
    at("2023-05-15 00:00"),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -0.5,
    -0.500001,
    0.4,
    0.5,
    1,
    1.5,
    60,
    120,
    1800,
    3600.001,
    7 * 86400,
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.06):
        return None if rng.random() < null_rate else value

    def random_timestamp() -> datetime:
        if rng.random() < 0.3:
            return at("2023-03-20") + timedelta(
                milliseconds=rng.randrange(55 * 86_400_000)
            )
        return choice(BASE_TIMESTAMPS) + timedelta(seconds=choice(OFFSET_SECONDS))

    def random_timestamp_str() -> str | None:
        valid = random_timestamp().isoformat() + choice(["+0300", "-0430", ""])
        return (
            valid
            if rng.random() < 0.9
            else choice([None, "n/a", "2023-02-30T10:00:00", "2023-04-03 10:00:00", ""])
        )

    def random_key() -> str | None:
        return choice(
            [
                choice(KEYS),
                choice(KEYS),
                choice(KEYS),
                choice(EDGE_CASE_KEYS),
                "DESK-1",
                "DESK-1",
            ]
        )

    def random_transition() -> tuple:
        status_pair = choice(
            [(choice(STATUSES), choice(STATUSES))] * 5 + [(DONE, RETURNED)]
        )
        return (
            random_key(),
            maybe_null(random_timestamp()),
            choice(LOGINS),
            choice(NAMES),
            *status_pair,
        )

    def random_history_item() -> dict | None:
        field = choice(
            [
                "status",
                "status",
                "status",
                "assignee",
                "assignee",
                "priority",
                "Status",
                None,
                "Link",
            ]
        )
        values = {
            "assignee": LOGINS,
            "priority": ["Low", "High", None],
            "Link": [*KEYS[::3], "GONE-1", None, None],
        }
        old, new = rng.choices(values.get(field, STATUSES), k=2)
        return maybe_null({"field": field, "fromstring": old, "tostring": new})

    def random_history() -> dict | None:
        author = maybe_null({"key": choice(LOGINS), "displayname": choice(NAMES)})
        items = maybe_null([random_history_item() for _ in range(rng.randrange(4))])
        return maybe_null(
            {"created": random_timestamp_str(), "author": author, "items": items}
        )

    def random_issue(issue_key: str | None) -> tuple:
        fields = {
            "created": random_timestamp_str(),
            "resolutiondate": random_timestamp_str(),
            "status": maybe_null({"name": choice(STATUSES)}),
            "summary": choice(NAMES),
            "reporter": maybe_null(
                {
                    "key": choice(["r1", "r1", "r1", "r2", None]),
                    "displayname": choice(NAMES),
                }
            ),
            "components": maybe_null(
                [
                    maybe_null({"name": choice(["A", "A", "A", "B", None])})
                    for _ in range(choice([0, 1, 1, 2, 3]))
                ]
            ),
            "issuetype": maybe_null(
                {"name": choice(["Task", "Task", "Incident", "Sub-task", None])}
            ),
            "labels": choice([None, [], [None], ["test"], ["Test", "retest"], ["vip"]]),
            "customfield_1": maybe_null(choice([*KEYS, "GONE-1"]), 0.2),
            "customfield_6": issue_key and f"L{issue_key[-1]}",
        }
        histories = [
            random_history()
            for _ in range(120 if issue_key == "DESK-1" else rng.randrange(12))
        ]
        if rng.random() < 0.6:
            histories.append(
                make_edit(random_timestamp_str(), ("status", DONE, CLOSED))
            )
        return (
            issue_key,
            maybe_null(fields),
            maybe_null({"histories": maybe_null(histories)}),
        )

    def random_response_body() -> str | None:
        hits = document(
            *(random_issue(random_key()) for _ in range(rng.randrange(5))),
            total=choice([None, None, 9]),
        )
        error = '{\n  "errorMessages": [\n    "timeout"\n  ]\n}\n'
        return choice(
            [
                hits,
                hits,
                hits,
                hits + hits,
                error + hits,
                hits + hits[: len(hits) // 2],
                error,
                None,
                " \n",
            ]
        )

    def build_csv_line_rows(records: list[str]) -> list[tuple]:
        # Inject malformed records: null, extra field, unclosed quote, stray quote, missing fields, invalid timestamp.
        corruptions = [
            lambda text: None,
            lambda text: text + ",x",
            lambda text: text + ',"open',
            lambda text: 'a"b' + text,
            lambda text: "",
            lambda text: text.replace("2023-", "2023-13-", 1),
        ]
        return [
            (
                line_number,
                line_number // 12,
                choice(corruptions)(text) if rng.random() < 0.03 else text,
            )
            for line_number, text in enumerate(records)
        ]

    transitions = [random_transition() for _ in range(700)]
    loop_start = at("2023-04-20 10:00")
    for i in range(60):
        status_pair = (WORKING, WAITING) if i % 2 else (WAITING, WORKING)
        transitions.append(
            (
                "DESK-1",
                loop_start + timedelta(seconds=i),
                "robot.mail",
                None,
                *status_pair,
            )
        )
        transitions.append(
            (
                choice(KEYS),
                loop_start + timedelta(seconds=60 * i + i // 20),
                "u1",
                "Анна",
                DONE,
                CLOSED,
            )
        )
    busy_days = [
        at("2023-04-03 11:00") + timedelta(days) for days in range(20) if days != 3
    ]
    transitions += [
        (issue_key, day, "u2", None, WORKING, WAITING)
        for day in busy_days
        for issue_key in KEYS[:9]
    ]
    transitions += rng.choices(transitions, k=100) + [transitions[-1]] * 80
    rng.shuffle(transitions)

    creations = [(random_key(), maybe_null(random_timestamp())) for _ in range(110)]
    redelivered_rows = [
        (*row[:2], choice(LOGINS), choice(NAMES), *row[4:])
        for row in rng.choices(transitions, k=120)
    ]
    incoming_rows = redelivered_rows + 2 * [random_transition() for _ in range(90)]
    labels = sorted(
        {
            f"{old} - {new}"
            for old in STATUSES
            for new in STATUSES
            if None not in (old, new)
        }
    )
    tables = {
        "status_log": rng.sample(
            [(3 * index - 50, *row) for index, row in enumerate(transitions)],
            len(transitions),
        ),
        "issue_creations": creations + creations[:20],
        "tracker_issues": [
            random_issue(issue_key) for issue_key in KEYS + EDGE_CASE_KEYS[1:]
        ],
        "search_responses": [
            (index, random_timestamp(), random_response_body()) for index in range(30)
        ],
        "transition_lines": build_csv_line_rows(
            [record(*row) for row in incoming_rows]
        ),
        "creation_lines": build_csv_line_rows(
            [record(random_key(), maybe_null(random_timestamp())) for _ in range(150)]
        ),
        "status_classes": [
            (
                maybe_null(choice(labels)),
                choice(["counted", "counted", "excluded", None]),
                choice(["queue", "active", "waiting", "review", "idle", None]),
            )
            for _ in range(110)
        ],
        "calendar_overrides": [
            (date(2023, 1, 2), False),
            (date(2023, 4, 5), None),
            (date(2023, 4, 9), False),
            (date(2023, 4, 11), False),
            (date(2023, 4, 15), True),
            (date(2023, 5, 1), False),
        ],
    }
    register_rows = [
        (issue_key, choice(["A", "B", None]), choice(["Low", None, "(none)"]))
        for issue_key in KEYS[3:]
    ]
    return tables | {
        "issue_register": register_rows,
        "branch_log": tables["status_log"][::2],
        "branch_creations": creations,
    }
