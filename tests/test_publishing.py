"""Tests for the verification report, CSV export and advertiser statements."""

import csv
import html
import re
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from adtally.errors import CheckError, ConfigError
from adtally.jobs.export import LINE_EXPORT, export_line_facts, write_statements
from adtally.jobs.verify import run_verification
from adtally.plans.check_config import BUILT_IN_CHECKS
from adtally.plans.period import Period
from adtally.plans.window import LoadWindow
from adtally.runtime.files import AtomicOutputFile
from adtally.sinks.csv_files import read_daily_csv
from adtally.sinks.html import read_report_rows
from adtally.sources.warehouse import Warehouse
from tests.odd_tables import NAMES
from tests.support import (
    make_fact_row,
    get_file_mtimes,
    to_sorted_rows,
    settings,
    write_tables,
)

TODAY = date(2024, 4, 22)


def rows_in(report):
    """Parse the report into (section number, row number, title, pipe-delimited cells) tuples."""
    sections = re.findall("<u>(.*?)</u>(.*?)</table>", report.read_text(), re.DOTALL)
    return [
        (section_no, row_no, html.unescape(title), html.unescape(cells))
        for section_no, (title, table) in enumerate(sections, start=1)
        for row_no, row in enumerate(re.findall("<tr.*?</tr>", table, re.DOTALL))
        for cells in ["|".join(re.findall("<t[hd]>(.*?)</t[hd]>", row, re.DOTALL))]
    ]


@pytest.fixture
def report(tmp_path):
    return tmp_path / "report.html"


@pytest.fixture
def verify(spark, empty_tables, report):
    def run_checks(*checks, **kwargs):
        config = {"checks": list(checks)}
        return run_verification(
            spark, config, empty_tables, str(report), today=TODAY, **kwargs
        )

    return run_checks


def test_report_matches_pandas_html_and_overwrites_existing_file(verify, report):
    report.write_text("an older and much longer report" * 1000)
    check_names = verify(
        {
            "name": "names",
            "title": "Q&A",
            "sql": "SELECT * FROM VALUES ('a<b', 10), (NULL, 9) AS t(`x.y & z`, n)",
            "order_by": ["n"],
        },
        {"name": "nothing", "sql": "SELECT line_id FROM {gold_line}"},
    )
    expected_tables = [
        pd.DataFrame({"x.y & z": [None, "a<b"], "n": [9, 10]}),
        pd.DataFrame({"line_id": []}),
    ]
    assert check_names == ["names", "nothing"]
    assert report.read_text() == " " + "".join(
        f"<p><b><u>{title}</u></b></p><div>{table.to_html(index=False)}</div><div> </div>"
        for title, table in zip(["Q&amp;A", "nothing"], expected_tables)
    )


def test_section_rendered_by_multiple_tasks_is_complete_and_ordered(
    spark, verify, report
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        verify({"name": "long", "sql": "SELECT 5000 - id AS n FROM range(5000)"})
    rows = [(row_no, cells) for _, row_no, _, cells in rows_in(report)]
    assert rows == [(0, "n"), *((n, str(n)) for n in range(1, 5001))]


def test_stored_rows_match_html_report(spark, verify, report, tmp_path):
    tied_keys_sql = (
        "SELECT nullif(id % 3, 0) AS k, concat('<', id, '&\n') AS v FROM range(3000)"
    )
    checks = [
        {"name": "tied", "sql": tied_keys_sql, "order_by": "k"},
        {"name": "none", "check": "line_drift"},
    ]
    multi_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "25",
    }
    with settings(spark, multi_partition_conf):
        verify(*checks, *checks, rows_folder=str(tmp_path / "rows"))
    stored_rows = to_sorted_rows(read_report_rows(spark, str(tmp_path / "rows")))
    assert stored_rows == rows_in(report) and len(stored_rows) == 6004


def test_failed_write_preserves_existing_report_and_leaves_no_temp_files(
    verify, report, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    report.write_text("older")
    monkeypatch.setattr(AtomicOutputFile, "copy_parts", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        verify({"name": "one", "sql": "SELECT 1"})
    assert (report.read_text(), list(report.parent.iterdir())) == ("older", [report])


@pytest.mark.parametrize(
    ("dates", "bound"),
    [
        ({}, "2024-04-09|2024-04-20|2024-04-21"),
        (
            {
                "start_date": "2020-01-01",
                "end_date": "2020-01-02",
                "report_date": "2020-01-03",
            },
            "2020-01-01|2020-01-02|2020-01-03",
        ),
    ],
)
def test_sql_templates_bind_default_or_explicit_dates(verify, report, dates, bound):
    verify(
        {"name": "dates", "sql": "SELECT :start_date a, :end_date b, :report_date c"},
        **dates,
    )
    assert rows_in(report)[1][-1] == bound


@pytest.mark.parametrize(
    "broken",
    [
        {"sql": "SELECT string(raise_error('boom'))"},
        {"sql": "SELECT no_such_column FROM {gold_line}"},
        {"check": "two_sided_period"},
    ],
    ids=["while running", "while planning", "for want of dates"],
)
def test_check_error_preserves_existing_report(verify, report, broken):
    report.write_text("older")
    checks = {"name": "first", "sql": "SELECT 1"}, {"name": "second", **broken}
    with pytest.raises(CheckError, match="check 'second' failed"):
        verify(*checks, report_date=TODAY)
    assert report.read_text() == "older"


def test_empty_config_writes_no_report(spark, empty_tables, report):
    assert run_verification(spark, {}, empty_tables, str(report)) == []
    assert not report.exists()


def test_every_built_in_check_renders_as_report_section(verify, report):
    verify(*({"name": name, "check": name} for name in BUILT_IN_CHECKS))
    titles = [
        (section_no, title)
        for section_no, row_no, title, _ in rows_in(report)
        if row_no == 0
    ]
    assert titles == list(enumerate(BUILT_IN_CHECKS, start=1))


# Synthetic campaign names that exercise serialization edge cases.
EDGE_CASE_NAMES = [
    *NAMES,
    "\r",
    "\n",
    '"',
    '\\"',
    ",",
    "\t",
    "nul\x00",
    "\x00",
    ' "x" ',
    "y" * 100_000,
]


@pytest.fixture(scope="module")
def named_lines(spark, tmp_path_factory):
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("named"),
        gold_line=[
            make_fact_row(line_id, day, spend="-0.000000001")
            for line_id in range(len(EDGE_CASE_NAMES))
            for day in ("2024-04-09", "2024-04-10", "2024-04-10")
        ],
        gold_meta=[
            {
                "line_id": n,
                "report_date": TODAY,
                "advertiser_id": n % 2,
                "campaign_name": name,
            }
            for n, name in enumerate(EDGE_CASE_NAMES)
        ],
    )
    return Warehouse(spark, warehouse_dir)


def test_export_round_trips_names_and_is_idempotent(spark, named_lines, tmp_path):
    for _ in range(2):
        export_line_facts(named_lines, str(tmp_path))
    exported_df = read_daily_csv(spark, str(tmp_path), LINE_EXPORT).select(
        "line_id", "campaign_name"
    )
    assert to_sorted_rows(exported_df) == [
        row for row in enumerate(EDGE_CASE_NAMES) for _ in range(2)
    ]


def test_full_export_drops_stale_partition_but_windowed_export_keeps_it(
    spark, named_lines, tmp_path
):
    export_dir = tmp_path / "export"
    single_day_warehouse = Warehouse(
        spark,
        write_tables(tmp_path / "gold", gold_line=[make_fact_row(1, "2024-04-10")]),
    )
    export_line_facts(named_lines, str(export_dir))
    export_line_facts(
        single_day_warehouse, str(export_dir), LoadWindow(date(2024, 4, 9), TODAY)
    )
    assert len(list(export_dir.glob("report_date=*"))) == 2
    export_line_facts(single_day_warehouse, str(export_dir))
    assert [partition.name for partition in export_dir.glob("report_date=*")] == [
        "report_date=2024-04-10"
    ]
    with pytest.raises(ConfigError, match="more than an earlier export"):
        export_line_facts(single_day_warehouse, str(tmp_path))


def test_export_round_trips_through_stdlib_csv_reader(named_lines, tmp_path):
    export_line_facts(named_lines, str(tmp_path))
    (csv_path,) = (tmp_path / "report_date=2024-04-10").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        rows = {int(row["line_id"]): row for row in csv.DictReader(csv_file)}
    names = [rows[line_id]["campaign_name"] for line_id in sorted(rows)]
    assert names == [name or "" for name in EDGE_CASE_NAMES]
    amounts = {(row["spend"], row["revenue"]) for row in rows.values()}
    assert amounts == {("-0.000000001", "0.000000000")}


def test_rewriting_statements_leaves_one_file_per_advertiser(named_lines, tmp_path):
    for _ in range(2):
        output_dir = write_statements(
            named_lines, Period(date(2024, 4, 9), TODAY), str(tmp_path)
        )
    files = sorted(get_file_mtimes(output_dir))
    assert [Path(name).parent.name for name in files] == [
        "advertiser_id=0",
        "advertiser_id=1",
    ]
    statement = Path(output_dir, files[0]).read_bytes().decode()
    assert statement.startswith(
        "<p><b><u>Advertiser 0</u></b></p><div><table>"
        "<tr><th>line</th><th>campaign</th><th>spend</th></tr>"
        "<tr><td>0</td><td>Plain</td><td>-0.000000002</td></tr><tr><td>2</td>"
    )
    assert statement.endswith("</td></tr></table></div><div> </div>")
