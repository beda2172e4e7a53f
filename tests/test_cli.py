"""Test the CLI's error handling, load planning and query listing."""

import pytest

from adtally.catalog import all_queries
from adtally.cli import main
from adtally.trials.loads import load_line_facts


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("adtally.cli.open_session", lambda name: spark)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("pacing", "unknown query"),
        (
            "budget_pacing --set today=2024-01-01",
            "unknown parameter 'today'; known are day",
        ),
        ("budget_pacing --set day=soon", "parameter 'day'"),
    ],
)
def test_invalid_query_arguments_log_error_and_exit_nonzero(
    odd_tables, caplog, arguments, complaint
):
    assert (
        main(f"query {arguments} --source {odd_tables} --gold {odd_tables}".split())
        == 1
    )
    assert complaint in caplog.text


def test_export_fails_on_missing_gold_location(tmp_path, caplog):
    assert main(f"export --gold {tmp_path}/glod --output {tmp_path}/out".split()) == 1
    assert "no gold folder" in caplog.text
    assert main(f"export --gold catalog:glod --output {tmp_path}/out".split()) == 1
    assert "no gold namespace" in caplog.text


def test_plan_prints_load_windows_without_writing(odd_tables, tmp_path, capsys):
    plan_args = f"plan --source {odd_tables} --gold {tmp_path} --datasets line".split()
    assert main(plan_args) == main([*plan_args, "--start-date", "2024-06-26"]) == 0
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "line None 2024-06-27 load",
        "line 2024-06-26 2024-06-27 skip",
    ]
    assert not any(tmp_path.iterdir())


def test_argument_parser_rejects_invalid_date(capsys):
    with pytest.raises(SystemExit):
        main("load --source a --staging b --gold c --start-date 2024-02-30".split())
    assert "neither NA nor" in capsys.readouterr().err


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(all_queries())
