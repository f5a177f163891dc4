"""Load sales feeds into a star schema and report on it."""

from __future__ import annotations

import argparse
import configparser
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starcube.loading import nightly
from starcube.loading.maintenance import compact_warehouse, consolidate_tables
from starcube.loading.relational import append_to_database, publish_to_database
from starcube.loading.retraction import retract_files
from starcube.loading.warehouse import (
    QUARANTINE,
    open_warehouse,
    warehouse_from_snapshot,
)
from starcube.model import FACT_TABLE, START, MasterData, Move, Position, Warehouse
from starcube.operators import crosstab, lattice, rollup
from starcube.operators.integrity import control_totals, require_integrity
from starcube.operators.master_data import Catalogue
from starcube.operators.ordering import sort_report
from starcube.operators.star import star_join
from starcube.plans.listing import JOBS
from starcube.runtime import build_session, create_small_df
from starcube.sources import database
from starcube.sources.database import Database
from starcube.sources.folders import Folder
from starcube.sources.publishing import Snapshot
from starcube.sources.sales_files import list_sales_files, watch_sales_files
from starcube.sources.tables import read_master_data, read_warehouse, write_parquet
from starcube.streaming.loading import load_continuously


def _position(text: str) -> Position:
    try:
        return Position(*text.split(","))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _move(text: str) -> Move:
    hierarchy, _, direction = text.partition(":")
    try:
        START.after(Move(hierarchy, direction))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return Move(hierarchy, direction)


def _build_database_config(url: str, args: argparse.Namespace) -> Database:
    """Connection settings. Credentials come from a file, to keep them off the command line."""
    if not args.login:
        return Database(url)
    settings = configparser.ConfigParser(interpolation=None)
    settings.read_string(args.login.read_text())
    return Database(url, dict(settings[settings.sections()[0]]))


def _read_master_data(spark: SparkSession, args: argparse.Namespace) -> MasterData:
    if args.master_data.startswith("jdbc:"):
        return database.read_master_data(
            spark, _build_database_config(args.master_data, args)
        )
    return read_master_data(spark, args.master_data)


def _resolve_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """The warehouse in a database, published in a folder, or stored as plain Parquet tables."""
    if args.warehouse.startswith("jdbc:"):
        return database.read_warehouse(
            spark, _build_database_config(args.warehouse, args)
        )
    published = Snapshot(spark, args.warehouse)
    if FACT_TABLE in published:
        return warehouse_from_snapshot(published)
    if not Folder(spark, args.warehouse).exists(f"{FACT_TABLE}.parquet"):
        raise ValueError(f"there is no warehouse in {args.warehouse}")
    return read_warehouse(spark, args.warehouse)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of sales files into a warehouse, and count the quarantined records."""
    if args.warehouse.startswith("jdbc:"):
        if not args.append:
            raise ValueError(
                "pass --append to add to a database, or use export to replace it"
            )
        catalogue = Catalogue.of(_read_master_data(spark, args))
        files = list_sales_files(spark, args.feed)
        quarantine = append_to_database(
            files, catalogue, _build_database_config(args.warehouse, args)
        )
    else:
        if FACT_TABLE in Snapshot(spark, args.warehouse) and not (
            args.append or args.replace
        ):
            raise ValueError(
                f"{args.warehouse} holds a warehouse; pass --append or --replace"
            )
        load = nightly.append_folder if args.append else nightly.load_folder
        load(spark, args.feed, _read_master_data(spark, args), args.warehouse)
        quarantine = Snapshot(spark, args.warehouse).table(QUARANTINE)
    return quarantine.groupBy("reject_reason").count().orderBy("count", ascending=False)


def _nightly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the files that are not loaded yet, then publish the rollup."""
    master = _read_master_data(spark, args)
    report = nightly.load_and_report(
        spark, args.feed, master, args.warehouse, args.report, args.at
    )
    return sort_report(report, args.at.levels)


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load sales files into a warehouse continuously as they land."""
    files = watch_sales_files(spark, args.feed, args.files_per_trigger)
    catalogue = Catalogue.of(_read_master_data(spark, args))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer = load_continuously(files, catalogue, args.warehouse).trigger(**trigger)
    writer.start().awaitTermination()
    return control_totals(open_warehouse(spark, args.warehouse))


def _retract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take the sales of wrongly loaded files back out of a warehouse."""
    return retract_files(list_sales_files(spark, args.files), args.warehouse)


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fail if a warehouse breaks a constraint, and otherwise give its control totals."""
    warehouse = _resolve_warehouse(spark, args)
    require_integrity(warehouse)
    return control_totals(warehouse)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite a published warehouse without its duplicate dimension rows."""
    compacted = compact_warehouse(open_warehouse(spark, args.warehouse), args.warehouse)
    return control_totals(warehouse_from_snapshot(compacted))


def _tidy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small folders of any published tables, and list the folders no longer in use."""
    unused = consolidate_tables(spark, args.published).unused_folders()
    return create_small_df(
        spark, [(folder,) for folder in unused], "unused_folder string"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the four tables of a relational database by those of a warehouse."""
    warehouse = _resolve_warehouse(spark, args)
    publish_to_database(
        warehouse, _build_database_config(args.to, args), args.batch_size
    )
    return control_totals(warehouse)


def _rollup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report profit and units at a position, with subtotals."""
    members: dict[str, list[str]] = {}
    for level, member in args.only:
        members.setdefault(level, []).append(member)
    star = star_join(_resolve_warehouse(spark, args))
    return sort_report(rollup.slice_and_dice(star, members, args.at), args.at.levels)


def _navigate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report after each of a series of drill-down and roll-up moves."""
    reports = lattice.navigate(_resolve_warehouse(spark, args), args.moves, args.at)
    return sort_report(reports, ["step", *lattice.MEMBER_COLUMNS])


def _crosstab(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tabulate units by city and quarter against the first articles, after their legend."""
    warehouse = _resolve_warehouse(spark, args)
    table = crosstab.crosstab_report(
        star_join(warehouse), warehouse.productdim, args.articles
    )
    table.legend.show(args.articles, truncate=False)
    return table.report


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made jobs on a folder of Parquet tables."""
    job = JOBS[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise ValueError(
            f"{args.job} writes nothing but its result; use --save to keep that"
        )
    return job(spark, args.tables, **({"output": args.output} if args.output else {}))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcube", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(
        action: Callable[..., DataFrame], *folders: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__[1:], help=action.__doc__)
        sub.set_defaults(action=action)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        sub.add_argument(
            "--login", type=Path, metavar="INI", help="properties for JDBC URLs"
        )
        sub.add_argument(
            "--save", metavar="FOLDER", help="write the result instead of printing"
        )
        sub.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        return sub

    def add_position(sub: argparse.ArgumentParser, default: Position = START) -> None:
        sub.add_argument(
            "--at", type=_position, default=default, metavar="LOCATION,PRODUCT,TIME"
        )

    modes = command(
        _load, "feed", "master-data", "warehouse"
    ).add_mutually_exclusive_group()
    modes.add_argument(
        "--append", action="store_true", help="add to an existing warehouse"
    )
    modes.add_argument(
        "--replace", action="store_true", help="build an existing one afresh"
    )
    sub = command(_nightly, "feed", "master-data", "warehouse", "report")
    add_position(sub, nightly.NIGHTLY_POSITION)
    sub = command(_watch, "feed", "master-data", "warehouse")
    sub.add_argument(
        "--every", help='such as "5 minutes"; by default stop when all is loaded'
    )
    sub.add_argument("--files-per-trigger", type=int, default=10_000)
    command(_retract, "warehouse").add_argument("files", nargs="+", metavar="FILE")
    command(_check, "warehouse")
    command(_compact, "warehouse")
    command(_tidy, "published")
    sub = command(_export, "warehouse")
    sub.add_argument("--to", required=True, metavar="JDBC_URL")
    sub.add_argument("--batch-size", type=int, default=database.DEFAULT_BATCH_SIZE)
    sub = command(_rollup, "warehouse")
    add_position(sub)
    sub.add_argument(
        "--only", nargs=2, action="append", default=[], metavar=("LEVEL", "MEMBER")
    )
    sub = command(_navigate, "warehouse")
    add_position(sub)
    sub.add_argument(
        "moves", type=_move, nargs="+", help="such as location:down or time:up"
    )
    sub = command(_crosstab, "warehouse")
    sub.add_argument("--articles", type=int, default=crosstab.DEFAULT_WIDTH)
    sub = command(_run, "tables")
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument(
        "--output", metavar="FOLDER", help="where the job puts what it writes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, given as on the command line."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("starcube").setLevel(logging.INFO)
    try:
        result = args.action(build_session(), args)
        if args.save:
            write_parquet(result, args.save)
        else:
            result.show(args.show, truncate=False)
    except AnalysisException as mistake:
        raise SystemExit(f"starcube: {str(mistake).splitlines()[0]}") from mistake
    except (ValueError, FileExistsError) as mistake:
        raise SystemExit(f"starcube: {mistake}") from mistake
