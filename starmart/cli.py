"""Load, maintain and query a star schema of vehicle sales."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from starmart.plans.archive import archive_sales
from starmart.plans.compaction import TARGET_BYTES, compact_silver
from starmart.plans.deliveries import load_delivery
from starmart.plans.dimensions import restore_dimension
from starmart.plans.export import export_wide
from starmart.plans.facts import backfill_fact
from starmart.plans.held_sales import release_held_sales
from starmart.plans.repair import add_inferred_members, repair_duplicates
from starmart.plans.silver import REQUIRED_COLUMNS
from starmart.plans.star_job import INCREMENTAL, REBUILD, run_star_job
from starmart.plans.warehouse import Warehouse
from starmart.quality.gate import UnfitDelivery, enforce_thresholds
from starmart.query_index import QUERIES, SILVER_REPORTS, STAR_REPORTS
from starmart.schema import BRANCH, DEALER, DIMENSIONS, FACT_COLUMNS, FACT_TABLE
from starmart.session import build_session
from starmart.sources import upkeep
from starmart.sources.bronze import read_deliveries
from starmart.sources.schemas import (
    SchemaError,
    require_columns,
    normalize_column_names,
)
from starmart.streaming.batches import Schedule, read_sales_stream, infer_landing_schema
from starmart.streaming.star import load_star

log = logging.getLogger(__name__)

DIMENSION_TABLES = {dimension.table: dimension for dimension in DIMENSIONS}


def _create_warehouse(options: Namespace) -> Warehouse:
    schemas = (options.silver_schema, options.gold_schema)
    warehouse = Warehouse(build_session(), options.silver, options.gold, *schemas)
    warehouse.create_schemas()
    return warehouse


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.save(options.output, format=options.format, header=True)
    else:
        result.printSchema()
        result.show(truncate=40)


def run(options: Namespace) -> None:
    """Run the whole job on all raw folders: silver, the four dimensions, then the fact."""
    warehouse = _create_warehouse(options)
    flag = options.incremental_flag
    renames = dict(options.rename)
    run_star_job(
        options.bronze, warehouse, flag, renames=renames, run_log=warehouse.run_log
    )


def add(options: Namespace) -> None:
    """Add one delivery to silver and gold without reading the earlier ones."""
    warehouse = _create_warehouse(options)
    rows = read_deliveries(
        warehouse.spark, options.bronze, REQUIRED_COLUMNS, dict(options.rename)
    )
    if options.check:
        enforce_thresholds(rows)
    if not load_delivery(rows, warehouse, options.name):
        log.info("The delivery %s was loaded before", options.name)


def stream(options: Namespace) -> None:
    """Load silver and gold from the files that have landed since the stream last ran."""
    warehouse = _create_warehouse(options)
    spark = warehouse.spark
    needed = [*REQUIRED_COLUMNS, "ingested_at"]
    schema = options.schema or infer_landing_schema(spark, options.landing)
    sales = read_sales_stream(spark, options.landing, schema)
    sales = normalize_column_names(sales, needed, dict(options.rename))
    require_columns(sales.schema, needed, options.landing)
    schedule = Schedule(options.checkpoint, options.every)
    load_star(sales, warehouse, schedule, with_silver=True).awaitTermination()


def release(options: Namespace) -> None:
    """Move the held sales whose members are now all known to the fact."""
    warehouse = _create_warehouse(options)
    if warehouse.held_sales.exists():
        release_held_sales(
            warehouse.held_sales, warehouse.fact, warehouse.read_dimensions()
        )


def archive(options: Namespace) -> None:
    """Move the sales dated before a day to an archive, which is a star of its own."""
    live = _create_warehouse(options)
    archive_sales(
        live, replace(live, gold=options.to, gold_schema=options.schema), options.before
    )


def backfill(options: Namespace) -> None:
    """Reload the fact rows of a range of days from silver."""
    warehouse = _create_warehouse(options)
    backfill_fact(
        warehouse.sales.read(),
        warehouse.fact,
        warehouse.read_dimensions(),
        options.first_day,
        options.last_day,
        set_aside=warehouse.silver_table("undated_sales"),
    )


def adopt(options: Namespace) -> None:
    """Take over the five tables of a star that was built elsewhere, with all rows and keys."""
    warehouse = _create_warehouse(options)

    def read(folder: str, columns: Sequence[str]) -> DataFrame:
        rows = warehouse.spark.read.load(
            f"{options.source}/{folder}", format=options.format
        )
        rows = normalize_column_names(rows, columns, dict(options.rename))
        require_columns(rows.schema, columns, folder)
        return rows

    dimensions = {
        dimension: read(dimension.table, dimension.columns) for dimension in DIMENSIONS
    }
    warehouse.copy_in(dimensions, read(options.fact, FACT_COLUMNS))
    warehouse.set_up()


def register(options: Namespace) -> None:
    """Create the schemas, name the gold tables in the catalog and show their sizes."""
    warehouse = _create_warehouse(options)
    warehouse.set_up()
    if all(table.exists() for table in warehouse.star_tables().values()):
        warehouse.inventory().show()


def report(options: Namespace) -> None:
    """Run a report or an audit on the warehouse's current silver or gold tables."""
    warehouse = _create_warehouse(options)
    if options.name in SILVER_REPORTS:
        result = SILVER_REPORTS[options.name](warehouse.sales.read())
    else:
        result = STAR_REPORTS[options.name](
            warehouse.fact.read(), warehouse.read_dimensions()
        )
    _output_result(result, options)


def repair(options: Namespace) -> None:
    """Collapse dealers and branches with several keys, and give orphan keys a dimension row."""
    warehouse = _create_warehouse(options)
    repair_duplicates(warehouse, [DEALER, BRANCH])
    add_inferred_members(warehouse, DIMENSIONS)


def restore(options: Namespace) -> None:
    """Undo the loads of a gold table that came after a version."""
    table = _create_warehouse(options).star_tables()[options.table]
    if options.table == FACT_TABLE:
        table.restore(options.version)
    else:
        restore_dimension(table, DIMENSION_TABLES[options.table], options.version)


def compact(options: Namespace) -> None:
    """Merge small files in silver and gold, and print the folders that recent versions lack."""
    warehouse = _create_warehouse(options)
    silver = warehouse.sales
    if "ingested_at" in silver.current.schema.names:
        compact_silver(silver, options.target_bytes)
    unused = silver.retired_folders(options.keep_versions)
    for table in warehouse.star_tables().values():
        upkeep.compact(table, options.max_folders)
        unused += upkeep.unused_folders(table, options.keep_versions)
    for folder in unused:
        print(folder)


def export(options: Namespace) -> None:
    """Write the star as one wide table, split by year, and print its folder."""
    warehouse = _create_warehouse(options)
    print(
        export_wide(warehouse.fact.read(), warehouse.read_dimensions(), options.to).root
    )


def query(options: Namespace) -> None:
    """Run a report, check, model or trial load on a data folder."""
    _output_result(QUERIES[options.name](build_session(), options.data), options)


def queries(_: Namespace) -> None:
    """List the names that the query command takes."""
    for name, function in sorted(QUERIES.items()):
        print(f"{name:<30}{inspect.getdoc(function).splitlines()[0]}")


def _rename(text: str) -> tuple[str, str]:
    theirs, _, ours = text.partition("=")
    if not theirs or not ours:
        raise ArgumentTypeError(f"expected THEIRS=OURS, not {text!r}")
    return theirs, ours


def build_parser() -> ArgumentParser:
    """One subcommand per function above, with its docstring as the help text."""
    located = ArgumentParser(add_help=False)
    located.add_argument("--silver", required=True, help="folder of the silver tables")
    located.add_argument("--gold", required=True, help="folder of the gold tables")
    located.add_argument(
        "--silver-schema", default="silver", help="its name in the catalog"
    )
    located.add_argument(
        "--gold-schema", default="gold", help="its name in the catalog"
    )

    renamed = ArgumentParser(add_help=False)
    renamed.add_argument(
        "--rename",
        type=_rename,
        action="append",
        default=[],
        metavar="THEIRS=OURS",
        help="a source column that has another name here; may be repeated",
    )

    raw = ArgumentParser(add_help=False, parents=[renamed])
    raw.add_argument("--bronze", required=True, nargs="+", help="raw Parquet folders")

    shown = ArgumentParser(add_help=False)
    shown.add_argument(
        "--output", help="a new folder; without it the first rows are shown"
    )
    shown.add_argument(
        "--format", default="parquet", help="of the output, such as csv or json"
    )

    parser = ArgumentParser("starmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = action.__doc__
        added = commands.add_parser(
            action.__name__, parents=parents, help=summary, description=summary
        )
        added.set_defaults(action=action)
        return added

    command(run, raw, located).add_argument(
        "--incremental-flag",
        choices=(REBUILD, INCREMENTAL),
        default=REBUILD,
        help="0 rebuilds the fact, 1 merges into it",
    )

    adding = command(add, raw, located)
    adding.add_argument(
        "--name", required=True, help="a delivery is loaded once per name"
    )
    adding.add_argument(
        "--check", action="store_true", help="refuse it if too many rows are bad"
    )

    streaming = command(stream, renamed, located)
    streaming.add_argument(
        "--landing", required=True, help="folder in which Parquet files land"
    )
    streaming.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    streaming.add_argument(
        "--every", help='such as "5 minutes"; without it, catch up and stop'
    )
    streaming.add_argument(
        "--schema", help="the files' columns as DDL; else all that they have"
    )

    command(release, located)

    archiving = command(archive, located)
    archiving.add_argument(
        "--before", required=True, type=date.fromisoformat, help="the cutoff"
    )
    archiving.add_argument("--to", required=True, help="folder of the archive's tables")
    archiving.add_argument(
        "--schema", default="archive", help="its name in the catalog"
    )

    backfilling = command(backfill, located)
    backfilling.add_argument("first_day", type=date.fromisoformat)
    backfilling.add_argument("last_day", type=date.fromisoformat)

    adopting = command(adopt, renamed, located)
    adopting.add_argument(
        "--source", required=True, help="folder with one folder per table"
    )
    adopting.add_argument(
        "--fact", default=FACT_TABLE, help="the name of the fact's folder"
    )
    adopting.add_argument(
        "--format", default="parquet", help="any that the session can read"
    )

    command(register, located)
    command(report, located, shown).add_argument(
        "name", choices=[*SILVER_REPORTS, *STAR_REPORTS]
    )
    command(repair, located)

    restoring = command(restore, located)
    restoring.add_argument("table", choices=[*DIMENSION_TABLES, FACT_TABLE])
    restoring.add_argument("version", type=int)

    compacting = command(compact, located)
    compacting.add_argument(
        "--max-folders", type=int, default=8, help="tolerated per quarter"
    )
    compacting.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="in silver"
    )
    compacting.add_argument(
        "--keep-versions", type=int, default=10, help="that stay readable"
    )

    command(export, located).add_argument(
        "--to", required=True, help="folder of the export"
    )

    querying = command(query, shown)
    querying.add_argument("name", choices=QUERIES, metavar="NAME")
    querying.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    command(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if its input was refused."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        options.action(options)
    except (SchemaError, UnfitDelivery) as refusal:
        log.error("Refused: %s", refusal)
        return 1
    return 0
