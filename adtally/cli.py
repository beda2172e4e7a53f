"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from adtally.catalog import Query, all_queries
from adtally.config.reader import resolve_choice, read_connections, read_packaged_config
from adtally.errors import AdtallyError, ConfigError
from adtally.jobs import recovery
from adtally.jobs.closing import FiscalMonth, close_month
from adtally.jobs.compact import compact
from adtally.jobs.export import export_line_facts, write_statements
from adtally.jobs.load import Loader, run_load
from adtally.jobs.social import run_social_summary
from adtally.jobs.verify import run_verification
from adtally.plans.load_config import Dataset, parse_datasets, select_datasets
from adtally.plans.period import ReportDates
from adtally.plans.window import LoadWindow, parse_date_parameter
from adtally.runtime.files import exists
from adtally.runtime.session import open_session
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import DELIVERY_LOGS, Table
from adtally.sources.warehouse import Locations, Warehouse, catalog_name
from adtally.streaming import alerts, facts, monitors
from adtally.streaming.progress import StreamSettings

logger = logging.getLogger(__name__)

_STREAMS = {
    "line-facts": facts.start_line_facts,
    "sku-facts": facts.start_sku_facts,
    "source-frontier": monitors.start_source_frontier,
    "arrival-monitor": monitors.start_arrival_monitor,
    "budget-alerts": alerts.start_budget_alerts,
}

# How the text of ``--set`` is read, by the type of the parameter's default.
_VALUE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    str: str,
    type(None): str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The result is the exit status: 1 if the job refused to go on."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adtally").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    try:
        args.run(args)
    except AdtallyError as refusal:
        logger.error("%s", refusal)
        return 1
    return 0


def _load(args: Namespace) -> None:
    """Load each dataset's new days into its curated table."""
    warehouse = _warehouse(args)
    config = args.config or read_packaged_config("daily_load")
    dates = args.start_date, args.end_date
    run_load(warehouse.spark, config, warehouse.locations, args.datasets, *dates)


def _plan(args: Namespace) -> None:
    """Show between which dates each dataset would load, without loading anything."""
    loader = Loader(_warehouse(args))
    for dataset in select_datasets(_get_datasets(args), args.datasets):
        window = loader.window(dataset, args.start_date, args.end_date)
        print(
            dataset.name,
            window.start,
            window.end,
            "load" if window.has_days else "skip",
        )


def _verify(args: Namespace) -> None:
    """Run the configured checks and publish them as one HTML report."""
    warehouse = _open_existing_warehouse(args)
    config = args.config or read_packaged_config("verification")
    dates = args.start_date, args.end_date, args.report_date
    run_verification(warehouse.spark, config, warehouse.locations, args.output, *dates)


def _social_summary(args: Namespace) -> None:
    """Rebuild the second channel's summary by fiscal week."""
    warehouse = _warehouse(args)
    config = args.config or read_packaged_config("social_summary")
    run_social_summary(warehouse.spark, config, warehouse.locations)


def _adopt(args: Namespace) -> None:
    """Copy existing curated tables into a new gold folder, in the layout that loads maintain."""
    warehouse = _warehouse(args)
    origin = Warehouse(warehouse.spark, replace(warehouse.locations, gold=args.origin))
    recovery.adopt(
        origin, Warehouse(warehouse.spark, args.gold), _get_target_tables(args)
    )


def _catch_up(args: Namespace) -> None:
    """Load a dataset's backlog in slices, each stored before the next begins."""
    slices = list(
        recovery.backfill(_warehouse(args), _get_dataset(args), args.slice_days)
    )
    logger.info("loaded %d slice(s)", len(slices))


def _reload(args: Namespace) -> None:
    """Replace the loaded days for which source rows have arrived since a given moment."""
    recovery.reload_days_changed_since(
        _open_existing_warehouse(args), _get_dataset(args), args.since
    )


def _repair(args: Namespace) -> None:
    """Remove the rows that retried loads left twice in the curated tables."""
    warehouse = _open_existing_warehouse(args)
    for table in _get_target_tables(args):
        recovery.remove_copies(CuratedTable.of(warehouse, table))


def _compact(args: Namespace) -> None:
    """Store the current rows of the delivery logs for the days that have changed."""
    warehouse = _warehouse(args)
    for log in DELIVERY_LOGS:
        compact(warehouse, log)


def _close(args: Namespace) -> None:
    """Book a fiscal month's spend per advertiser, and adjust the months closed before it."""
    close_month(_warehouse(args), args.month, args.opened, args.grace_days)


def _export(args: Namespace) -> None:
    """Write the curated line facts strictly between two dates, or all, as daily CSV files."""
    window = LoadWindow(args.start_date, args.end_date or date.max)
    export_line_facts(_open_existing_warehouse(args), args.output, window)


def _statements(args: Namespace) -> None:
    """Write one HTML statement per advertiser, by default for the verification's period."""
    period = ReportDates.resolve(args.start_date, args.end_date).period()
    logger.info(
        "wrote %s",
        write_statements(_open_existing_warehouse(args), period, args.output),
    )


def _stream(args: Namespace) -> None:
    """Keep a table up to date as source files arrive."""
    settings = StreamSettings(args.state, args.interval, args.files_per_batch)
    _STREAMS[args.name](_warehouse(args), settings).awaitTermination()


def _query(args: Namespace) -> None:
    """Run a check, report, model or trial run; show its first rows or store all as Parquet."""
    query = resolve_choice(all_queries(), args.name, "query")
    parameters = dict(_parse_query_parameter(query, setting) for setting in args.set)
    warehouse = _open_existing_warehouse(args)
    result = query(warehouse.spark, warehouse.locations, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _queries(_: Namespace) -> None:
    """List the queries, with the parameters that --set can change and their defaults."""
    for name, query in all_queries().items():
        defaults = [
            f"[{parameter}={value}]"
            for parameter, value in _get_query_defaults(query).items()
        ]
        print(f"{name:32}", inspect.getdoc(query).splitlines()[0], *defaults)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="adtally", description="Daily advertising figures on Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="also log types and first rows"
    )
    parser.add_argument(
        "--connections", help="a file on how to read tables that lie elsewhere"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[Namespace], None], *folders: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run, source=None, staging=None, use_compacted=False)
        for layer in folders:
            sub.add_argument(
                f"--{layer}", required=True, help="a folder, or catalog:NAMESPACE"
            )
        return sub

    def dates(sub: ArgumentParser, *names: str) -> None:
        for name in names:
            sub.add_argument(
                f"--{name}-date", type=_date, help="yyyy-MM-dd, or NA (the default)"
            )

    load = command(_load, "source", "staging", "gold")
    plan = command(_plan, "source", "gold")
    for sub in (load, plan):
        sub.add_argument("--datasets", help="comma-separated names; all if left out")
        dates(sub, "start", "end")

    verify = command(_verify, "source", "gold")
    verify.add_argument("--output", required=True, help="the HTML file to write")
    dates(verify, "start", "end", "report")

    social = command(_social_summary, "source", "gold")

    adopt = command(_adopt, "gold")
    adopt.add_argument(
        "--from", dest="origin", required=True, help="folder of the existing tables"
    )

    catch_up = command(_catch_up, "source", "staging", "gold")
    catch_up.add_argument("--dataset", required=True)
    catch_up.add_argument("--slice-days", type=int, default=14)

    reload = command(_reload, "source", "staging", "gold")
    reload.add_argument("--dataset", required=True)
    reload.add_argument(
        "--since", required=True, type=datetime.fromisoformat, help="in UTC"
    )

    repair = command(_repair, "gold")

    command(_compact, "source", "gold")

    close = command(_close, "source", "gold")
    close.add_argument(
        "--month", required=True, type=_fiscal_month, help="such as 2024-03"
    )
    close.add_argument(
        "--opened", required=True, type=_fiscal_month, help="the ledger's first one"
    )
    close.add_argument("--grace-days", type=int, default=2)

    for sub in (command(_export, "gold"), command(_statements, "gold")):
        sub.add_argument("--output", required=True, help="the folder to write to")
        dates(sub, "start", "end")

    stream = command(_stream, "source", "gold")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--state", required=True, help="shared folder for the stream's progress"
    )
    stream.add_argument(
        "--interval", help="such as '10 minutes'; if left out, catch up and stop"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = command(_query, "source", "gold")
    query.add_argument("name")
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    query.add_argument("--output", help="a new folder for the result")

    command(_queries)

    for sub in (verify, query):
        sub.add_argument(
            "--use-compacted", action="store_true", help="read what 'compact' stored"
        )
    for sub in (load, plan, verify, social, adopt, catch_up, reload, repair):
        sub.add_argument(
            "--config", help="a TOML, YAML or JSON file; the packaged one if left out"
        )
    return parser


def _date(text: str) -> date | None:
    try:
        return parse_date_parameter(text)
    except ConfigError as error:
        raise ArgumentTypeError(str(error)) from None


def _fiscal_month(text: str) -> FiscalMonth:
    return FiscalMonth(*map(int, text.split("-")))


def _warehouse(args: Namespace) -> Warehouse:
    connections = read_connections(args.connections or {})
    folders = args.source or args.gold, args.gold, args.staging
    locations = Locations(
        *folders, connections=connections, use_compacted=args.use_compacted
    )
    return Warehouse(open_session("adtally"), locations)


def _open_existing_warehouse(args: Namespace) -> Warehouse:
    """Refuses a gold folder that is not there; a mistyped one would pass for empty tables."""
    warehouse = _warehouse(args)
    if namespace := catalog_name(args.gold):
        if not warehouse.spark.catalog.databaseExists(namespace):
            raise ConfigError(f"there is no gold namespace {namespace}")
    elif not exists(warehouse.spark, args.gold):
        raise ConfigError(f"there is no gold folder {args.gold}")
    return warehouse


def _get_datasets(args: Namespace) -> list[Dataset]:
    return parse_datasets(args.config or read_packaged_config("daily_load"))


def _get_dataset(args: Namespace) -> Dataset:
    return resolve_choice(
        {dataset.name: dataset for dataset in _get_datasets(args)},
        args.dataset,
        "dataset",
    )


def _get_target_tables(args: Namespace) -> list[Table]:
    return list(
        dict.fromkeys(
            dataset.target for dataset in _get_datasets(args) if dataset.target
        )
    )


def _get_query_defaults(query: Query) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        each.name: each.default
        for each in parameters
        if type(each.default) in _VALUE_PARSERS
    }


def _parse_query_parameter(query: Query, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    read = _VALUE_PARSERS[
        type(resolve_choice(_get_query_defaults(query), name, "parameter"))
    ]
    try:
        return name, read(text)
    except ValueError as error:
        raise ConfigError(f"parameter '{name}': {error}") from None
