from __future__ import annotations

from datetime import date

import pytest

from sojourn.cli import main, parse_options
from sojourn.config import Selection
from sojourn.jobs import all_jobs
from sojourn.plans.backfill import backfill_monthly_reports
from sojourn.plans.reports import export_report_csv, monthly_report_job
from tests.builders import at, collect_tuples, write_helpdesk


def test_list_and_describe_jobs(capsys):
    main(["list"])
    listed_jobs = capsys.readouterr().out.split()
    for name, job in all_jobs().items():
        assert name in listed_jobs
        assert parse_options(job, []) == {}
    main(["describe", "oldest_issues"])
    assert "limit=200000" in capsys.readouterr().out


def test_options_are_parsed_by_type():
    options = [
        "as_of=2023-06-15",
        "output_dir=/reports",
        "selection.projects=LAB,BILL",
        "selection.limit=",
    ]
    assert parse_options(monthly_report_job, options) == {
        "as_of": date(2023, 6, 15),
        "output_dir": "/reports",
        "selection": Selection(projects=("LAB", "BILL"), limit=None),
    }
    assert parse_options(export_report_csv, ["strict=true"]) == {"strict": True}
    assert parse_options(backfill_monthly_reports, ["rebuild=2023-01-01"]) == {
        "rebuild": (date(2023, 1, 1),)
    }


@pytest.mark.parametrize(
    "option", ["colour=red", "as_of=soon", "strict=maybe", "dialect=utf-8"]
)
def test_invalid_option_exits_before_spark_starts(option):
    with pytest.raises(SystemExit):
        main(["run", "export_report_csv", "anywhere", option])


def test_run_saves_job_result(spark, tmp_path):
    creations = [("A-1", at("2023-01-02")), ("A-2", at("2023-01-01"))]
    folder = write_helpdesk(tmp_path / "data", issue_creations=creations)
    main(
        ["run", "oldest_issues", folder, "limit=1", "--save", str(tmp_path / "result")]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "result")), "issue_key"
    ) == [("A-2",)]
