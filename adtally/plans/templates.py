"""Run user-defined SQL with tables and dates bound by name.

In a template, ``{table_name}`` refers to a declared table at its configured location and ``:name``
to a date parameter. Spark binds both, so paths and parameters are never interpolated into the SQL
text. Use ``{{`` and ``}}`` for literal braces. The following views are also available:

* ``{current_engagement_metrics}``, ``{current_conversion_metrics}``, ``{current_product_metrics}``:
  the highest revision of each record, with amount and date strings parsed;
* ``{line_setups}``: each line's latest booking, parsed the same way;
* ``{line_descriptions}``: each line's latest curated metadata;
* ``{staged}``, in a dataset's ``upsert_sql`` only: the batch that has just been staged.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.datasets.lines import line_descriptions, line_setups
from adtally.errors import ConfigError
from adtally.sources.tables import DELIVERY_LOGS, Table
from adtally.sources.warehouse import Warehouse

_VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    **{
        f"current_{log.name}": partial(Warehouse.current, table=log)
        for log in DELIVERY_LOGS
    },
    "line_setups": line_setups,
    "line_descriptions": line_descriptions,
}


class QueryTemplate:
    """SQL restricted to declared ``tables``, views and the runtime DataFrames in ``given``."""

    def __init__(
        self, text: str, tables: Mapping[str, Table], given: Collection[str] = ()
    ) -> None:
        readers = {
            name: partial(Warehouse.read, table=table) for name, table in tables.items()
        }
        readers.update(_VIEWS)
        try:
            placeholders = {name for _, name, _, _ in Formatter().parse(text)} - {
                None,
                *given,
            }
        except ValueError as error:
            raise ConfigError(f"query template cannot be read: {error}") from None
        if unknown := sorted(placeholders - readers.keys()):
            raise ConfigError(f"query template names unknown tables: {unknown}")
        self.text = text
        self._readers = {name: readers[name] for name in placeholders}

    def run(
        self, warehouse: Warehouse, dates: Mapping[str, date | str], **given: DataFrame
    ) -> DataFrame:
        """Bind the tables and dates and return the query as a lazily evaluated DataFrame."""
        dfs = {name: read(warehouse) for name, read in self._readers.items()} | given
        sql = self.text if dfs else self.text.format()
        literals = {name: F.expr(f"DATE '{day}'") for name, day in dates.items()}
        return warehouse.spark.sql(sql, args=literals, **dfs)
