"""The command line: `python -m wardlake <command>`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime
from zlib import crc32

from pyspark.sql import SparkSession

from wardlake.operators.expectations import ExpectationError
from wardlake.plans.registry import all_jobs
from wardlake.production import export, runs
from wardlake.production.faults import corrupt_table
from wardlake.production.generator import generate_tables
from wardlake.session import build_session
from wardlake.sources.catalog import register_lake
from wardlake.sources.landing import UnreadableFilesError
from wardlake.sources.storage import Location
from wardlake.sources.tables import Lake
from wardlake.specs import STAGED_ENTITIES, SpecError, bundled_spec
from wardlake.specs.stored import find_spec, load_specifications
from wardlake.streaming import headed
from wardlake.streaming.bronze import INGESTED_ENTITIES
from wardlake.streaming.updates import daily_update
from wardlake.streaming.withdrawals import withdraw_files


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one run of invented records into a volume."""
    run_name = args.run_name or datetime.now(UTC).strftime("%Y_%m_%dT%H_%M_%SZ")
    seed = crc32(run_name.encode()) if args.seed is None else args.seed
    tables = generate_tables(
        spark,
        map(bundled_spec, STAGED_ENTITIES),
        seed,
        args.min_records,
        args.max_records,
    )
    if args.inject_bad_data:
        tables = [
            (spec, corrupt_table(rows, spec, run_name, seed)) for spec, rows in tables
        ]
    is_new = export.write_run(
        Location(spark, args.volume), run_name, tables, has_faults=args.inject_bad_data
    )
    print(f"Wrote run {run_name}." if is_new else f"Run {run_name} exists already.")


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Corrupt and land the new runs of a volume."""
    volume = Location(spark, args.volume)
    rates, landed = runs.prepare_runs(
        volume, args.inject_bad_data, args.create_landing_zone, args.seed
    )
    if rates is not None:
        rates.orderBy("run_name", "entity").show(truncate=False)
    if landed is not None:
        landed.groupBy("action").count().show()


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new landing files through bronze and stage into silver."""
    specs = None
    if args.specs:
        folder = Location(spark, args.specs)
        specs = [
            (folder / name).read_text()
            for name in folder.names()
            if name.endswith(".json")
        ]
    lake = daily_update(
        spark,
        args.landing,
        args.lake,
        args.entities,
        args.sub_path,
        specs,
        args.silver,
        args.full_refresh,
    )
    if args.database:
        register_lake(lake, args.database)


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take bad files back out of a current table, and keep them out."""
    withdraw_files(Lake(spark, args.lake), args.table, args.files)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one table strictly by its header, and upsert it by a stored spec if there are specs."""
    lake = Lake(spark, args.lake)
    options = {
        "full_refresh": args.full_refresh,
        "set_aside_bad_files": args.set_aside_bad_files,
    }
    if not args.specs:
        headed.ingest_strict(lake, args.landing, args.table, **options)
        return
    load_specifications(lake, args.specs)
    headed.ingest_for_spec(lake, args.landing, find_spec(lake, args.table), **options)
    headed.refresh_from_spec_table(lake, args.table)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record a volume's files in a lake, for the reports on files and raw lines."""
    runs.archive_volume(
        Location(spark, args.volume), Lake(spark, args.lake), args.with_lines
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a lake or on a folder of Parquet tables."""
    job = all_jobs()[args.job]
    stores = "output_root" in inspect.signature(job).parameters
    result = job(
        spark, args.data_dir, **({"output_root": args.output_root} if stores else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlake")
    parser.add_argument(
        "--master", help="the Spark master, if not given by spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    def command(action, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in positional:
            added.add_argument(name)
        return added

    options = command(generate, "volume")
    options.add_argument("--run-name", help="by default the present time")
    options.add_argument(
        "--seed", type=int, help="by default it follows from the run name"
    )
    options.add_argument(
        "--min-records", type=int, default=1, help="the fewest patients"
    )
    options.add_argument(
        "--max-records", type=int, default=1000, help="the most patients"
    )
    options.add_argument(
        "--inject-bad-data",
        action="store_true",
        help="add faults now, which saves a rewrite",
    )

    options = command(prepare, "volume")
    options.add_argument(
        "--inject-bad-data", action=argparse.BooleanOptionalAction, default=True
    )
    options.add_argument(
        "--create-landing-zone", action=argparse.BooleanOptionalAction, default=False
    )
    options.add_argument("--seed", type=int, default=42)

    options = command(update, "landing", "lake")
    options.add_argument(
        "--entities",
        default=INGESTED_ENTITIES,
        help="comma-separated entities to ingest",
    )
    options.add_argument(
        "--silver",
        default="encounters",
        help="comma-separated entities to keep current",
    )
    options.add_argument(
        "--sub-path", help="a folder between the landing root and the entity folders"
    )
    options.add_argument(
        "--specs", help="a folder of positional specs; by default the bundled ones"
    )
    options.add_argument(
        "--database", help="register the tables in this database of the catalog"
    )
    rebuilt = "rebuild everything from the landing files, or only these comma-separated tables from the layer before"
    options.add_argument(
        "--full-refresh",
        nargs="?",
        const=True,
        default=False,
        metavar="TABLES",
        help=rebuilt,
    )

    options = command(withdraw, "lake", "table")
    options.add_argument(
        "files",
        nargs="+",
        help="paths as the stage table has them in file_metadata.file_path",
    )

    options = command(refresh, "landing", "lake")
    options.add_argument("--table", default="encounters")
    options.add_argument("--specs", help="a folder of header-based specs")
    options.add_argument("--set-aside-bad-files", action="store_true")
    options.add_argument("--full-refresh", action="store_true")

    options = command(archive, "volume", "lake")
    options.add_argument(
        "--with-lines",
        action="store_true",
        help="also store the lines of the landed files",
    )

    options = command(run)
    options.add_argument(
        "job", choices=sorted(all_jobs()), metavar="job", help="one of %(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument(
        "--output-root", help="where the job keeps the tables that it stores"
    )
    options.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    try:
        args.action(build_session(args.master), args)
    except (
        SpecError,
        ExpectationError,
        headed.BadFilesError,
        UnreadableFilesError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(str(error)) from error
