"""Export curated data as daily CSV files for a downstream team and as advertiser statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.datasets.lines import with_line_description
from adtally.functions.measures import MONEY_TYPE, sum_measures
from adtally.functions.text import format_cell, escape_html
from adtally.operators.frames import union_by_name
from adtally.plans.period import Period
from adtally.plans.window import ALL_DAYS, LoadWindow
from adtally.runtime.files import join_path
from adtally.runtime.scratch import temporary_table
from adtally.sinks.csv_files import write_daily_csv
from adtally.sinks.html import SECTION_END, SECTION_START, write_documents
from adtally.sources.tables import GOLD_LINE, Table
from adtally.sources.warehouse import Warehouse

LINE_EXPORT = Table(
    "line_export",
    {
        "line_id": "bigint",
        "report_date": "date",
        "campaign_id": "bigint",
        "advertiser_id": "bigint",
        "campaign_name": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": MONEY_TYPE,
        "conversions": "bigint",
        "revenue": MONEY_TYPE,
    },
    keys=("line_id", "report_date"),
)

# HTML templates for an advertiser statement.
_STATEMENT_START = (
    SECTION_START % "Advertiser %s"
    + "<table><tr><th>line</th><th>campaign</th><th>spend</th></tr>"
)
_STATEMENT_ROW = "<tr><td>%s</td><td>%s</td><td>%s</td></tr>"
_STATEMENT_END = "</table>" + SECTION_END


def export_line_facts(
    warehouse: Warehouse, output_dir: str, window: LoadWindow = ALL_DAYS
) -> None:
    """Write the curated line facts with advertiser ID and campaign name as daily CSV files.

    Duplicate rows are dropped. Re-exporting a window overwrites the files for its days. A full
    export also deletes the files for days that are no longer in the table.
    """
    facts = window.restrict(warehouse.read(GOLD_LINE)).distinct()
    enriched_facts = with_line_description(
        facts, warehouse, "advertiser_id", "campaign_name"
    )
    write_daily_csv(
        enriched_facts.select(*LINE_EXPORT.columns), output_dir, window != ALL_DAYS
    )


def write_statements(warehouse: Warehouse, period: Period, output_dir: str) -> str:
    """Write one HTML statement per advertiser to a subdirectory for the period; return its path.

    Each statement lists the advertiser's lines in ascending ID order with their spend in the period.
    """
    period_dir = join_path(output_dir, f"{period.first}_{period.last}")
    with temporary_table(
        _get_statement_lines(warehouse, period), "statement-lines"
    ) as lines:
        write_documents(
            _render_statement_fragments(lines),
            "advertiser_id",
            ["part", "line_id"],
            period_dir,
        )
    return period_dir


def _render_statement_fragments(lines: DataFrame) -> DataFrame:
    """Render each statement's header, rows and footer as ``html``, with ``part`` as the sort key."""
    cells = [
        escape_html(format_cell(F.col(name), lines.schema[name].dataType))
        for name in ("line_id", "campaign_name", "spend")
    ]
    rows = lines.select(
        "advertiser_id",
        F.lit(1).alias("part"),
        "line_id",
        F.format_string(_STATEMENT_ROW, *cells).alias("html"),
    )
    header = F.format_string(_STATEMENT_START, "advertiser_id")
    header_and_footer = F.explode(
        F.create_map(F.lit(0), header, F.lit(2), F.lit(_STATEMENT_END))
    )
    advertisers = lines.select("advertiser_id").distinct()
    return union_by_name(
        [
            rows,
            advertisers.select(
                "advertiser_id", header_and_footer.alias("part", "html")
            ),
        ]
    )


def _get_statement_lines(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return curated spend per line for the period, excluding lines with no known advertiser."""
    facts = (
        period.restrict(warehouse.read(GOLD_LINE))
        .select(*GOLD_LINE.keys, "spend")
        .distinct()
    )
    line_spend = facts.groupBy("line_id").agg(*sum_measures("spend"))
    enriched_spend = with_line_description(
        line_spend, warehouse, "advertiser_id", "campaign_name"
    )
    return enriched_spend.where(F.col("advertiser_id").isNotNull())
