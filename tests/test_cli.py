"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from storelens.cli import discover_jobs, main
from tests.support import collect_sorted_tuples


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    main(["list"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_jobs == list(discover_jobs()) and "revenue_by_category" in listed_jobs
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_job_accepts_parameters_and_writes_output(spark, odd, tmp_path):
    main(
        [
            "run",
            "monthly_revenue_for_year",
            "--set",
            "year=2023",
            "--source",
            odd,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (date(2023, 12, 1), 0)
    ]


def test_generate_query_and_drop_from_a_settings_file(workspace, tmp_path, capsys):
    path = tmp_path / "settings.toml"
    sizes = "customers = 9\norders = 50\nstores = 2"
    path.write_text(
        f'schema = "{workspace.schema}"\nfolder = "{workspace.folder}"\n{sizes}'
    )
    main(["generate", "--settings", str(path)])
    main(
        [
            "metric",
            "sales",
            "--by",
            "category",
            "--where",
            "online",
            "--settings",
            str(path),
        ]
    )
    assert "Skincare" in capsys.readouterr().out
    main(["drop", "--settings", str(path)])
    assert workspace.schema_tables() == []


@pytest.mark.parametrize(
    "arguments",
    [["run", "order_count"], ["drop"], ["generate", "--settings", "missing.toml"]],
)
def test_command_exits_when_required_input_is_missing(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
