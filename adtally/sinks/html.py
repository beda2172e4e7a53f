"""HTML documents, rendered row by row on the executors and streamed to files.

A document is a sequence of sections, each with an underlined title, a table and a spacer. Tables
are never held in memory in full, and are never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from html import escape

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.text import format_cell, escape_html, quoted
from adtally.operators.frames import literal_frame, union_by_name
from adtally.runtime.files import AtomicOutputFile, has_data, join_path
from adtally.runtime.scratch import materialize, temporary_folder
from adtally.sinks.partitions import overwrite_partitions

# Document templates.
DOCUMENT_START = " "
SECTION_START = "<p><b><u>%s</u></b></p><div>"
SECTION_END = "</div><div> </div>"

# Report table templates, matching the output of pandas' DataFrame.to_html.
_TABLE_START = (
    '<table border="1" class="dataframe">\n  <thead>\n    <tr style="text-align: right;">\n'
    "%s    </tr>\n  </thead>\n  <tbody>\n"
)
_HEADER_CELL = "      <th>%s</th>\n"
_ROW = "    <tr>\n%s    </tr>"
_CELL = "      <td>%s</td>\n"
_TABLE_END = "  </tbody>\n</table>"

_SORTED_ROWS_SCHEMA = (
    "section_no int, title string, cells array<string>, part int, position long"
)


@dataclass(frozen=True)
class Section:
    """A titled table. Its materialized ``rows`` have string ``cells`` and a sort ``key``."""

    title: str
    columns: Sequence[str]
    rows: DataFrame


def store_section(
    title: str, df: DataFrame, order_by: Sequence[str], path: str
) -> Section:
    """Materialize ``df`` under a new ``path`` as a section, to be sorted by ``order_by`` (asc)."""
    cells = F.array(
        *(format_cell(df[quoted(field.name)], field.dataType) for field in df.schema)
    )
    sort_key = F.struct(
        *(F.col(quoted(name)).alias(f"by_{i}") for i, name in enumerate(order_by))
    )
    keyed_df = df.select(sort_key.alias("key"), cells.alias("cells"))
    keyed_df.orderBy("key")  # Fail fast if a sort column is not orderable.
    return Section(title, df.columns, materialize(keyed_df, "rows", path))


def store_sorted_sections(sections: Sequence[Section], path: str) -> None:
    """Write all sections to a new table at ``path``, each as a header followed by sorted rows."""
    section_dfs, sort_keys = [], []
    for index, section in enumerate(sections, start=1):
        header = section.rows.sparkSession.range(1, numPartitions=1)
        header = header.select(F.lit(list(section.columns)).alias("cells"))
        sort_keys.append(f"key_{index}")
        df = union_by_name(
            [header, section.rows.withColumnRenamed("key", sort_keys[-1])]
        )
        section_dfs.append(
            df.withColumns({"section_no": F.lit(index), "title": F.lit(section.title)})
        )
    id_cols = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    sorted_df = (
        union_by_name(section_dfs)
        .orderBy("section_no", *sort_keys, "cells")
        .withColumns(id_cols)
    )
    sorted_df.drop(*sort_keys).write.parquet(path)


def write_report(
    spark: SparkSession, sections: Sequence[Section], sorted_path: str, path: str
) -> None:
    """Render the output of :func:`store_sorted_sections` as a single HTML file at ``path``.

    An existing file is replaced only after the new one is complete.
    """
    cells = F.transform("cells", lambda cell: F.format_string(_CELL, escape_html(cell)))
    with temporary_folder(spark, "rendered") as temp_dir:
        rendered_path = join_path(temp_dir, "rows")
        (
            _read_numbered_rows(spark, sorted_path)
            .where(F.col("row_no") > 0)
            .repartition("part")
            .sortWithinPartitions("section_no", "part", "row_no")
            .select(
                "section_no", "part", F.format_string(_ROW, F.array_join(cells, ""))
            )
            .write.partitionBy("section_no", "part")
            .text(rendered_path)
        )
        with AtomicOutputFile(spark, path) as document:
            document.write(DOCUMENT_START)
            for index, section in enumerate(sections, start=1):
                headers = (escape(name, quote=False) for name in section.columns)
                document.write(SECTION_START % escape(section.title, quote=False))
                document.write(
                    _TABLE_START % "".join(_HEADER_CELL % name for name in headers)
                )
                document.copy_parts(join_path(rendered_path, f"section_no={index}"))
                document.write(_TABLE_END + SECTION_END)


def read_report_rows(spark: SparkSession, sorted_path: str) -> DataFrame:
    """Read the output of :func:`store_sorted_sections`, joining each row's cells with ``|``.

    Sections are numbered from 1, and row 0 of each section is its header.
    """
    cells = F.array_join("cells", "|").alias("cells")
    return _read_numbered_rows(spark, sorted_path).select(
        "section_no", "row_no", "title", cells
    )


def _read_numbered_rows(spark: SparkSession, sorted_path: str) -> DataFrame:
    """Number rows without shuffling them, by broadcasting one offset per section and partition."""
    df = spark.read.schema(_SORTED_ROWS_SCHEMA).parquet(sorted_path)
    running_count = F.sum("rows").over(Window.partitionBy("section_no").orderBy("part"))
    offsets = (
        df.groupBy("section_no", "part")
        .agg(F.count("*").alias("rows"), F.max("position").alias("last"))
        .select(
            "section_no", "part", (running_count - 1 - F.col("last")).alias("shift")
        )
    )
    joined_df = df.join(F.broadcast(offsets), ["section_no", "part"])
    return joined_df.withColumn("row_no", F.col("position") + F.col("shift"))


def write_documents(
    fragments: DataFrame, key: str, order_by: Sequence[str], path: str
) -> None:
    """Concatenate each key's ``html`` fragments, in order, into one file in its own partition.

    The sort can spill to disk and the output is streamed, so document size is not limited by
    memory. Spark's text writer appends a line separator to every row, so the trailing ``>`` of each
    fragment is stripped and used as that separator.

    The partition count is explicit because Spark would derive it from the data size, leaving a
    single task to open the files for thousands of small documents.
    """
    num_partitions = int(
        fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_df = fragments.repartition(num_partitions, key).sortWithinPartitions(
        key, *order_by
    )
    trimmed_df = sorted_df.select(key, F.left("html", F.length("html") - 1))
    overwrite_partitions(trimmed_df, key).text(path, lineSep=">")


def read_documents(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read the output of :func:`write_documents` as a string key and its ``html`` document."""
    schema = f"html string, {key} string"
    if not has_data(spark, path):
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).text(path, wholetext=True)
