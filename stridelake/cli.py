"""Manage a fitness activity data lake: ingest and maintain raw data, rebuild tables and query."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from stridelake.lake import Lake
from stridelake.plans.compaction import compact, upgrade, vacuum
from stridelake.plans.ingest import ingest
from stridelake.plans.rebuild import rebuild, refresh
from stridelake.plans.retirement import adopt, plan_retirement
from stridelake.plans.rollback import landing_history, roll_back
from stridelake.plans.sql import run_sql
from stridelake.plans.sync import sync
from stridelake.plans.verification import repair, verify
from stridelake.schemas import CATEGORIES, TYPED_TABLE_SCHEMAS
from stridelake.session import build_session
from stridelake.sources.datasets import load_logs


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        lake = Lake(build_session(), options.root, options.file_root, options.buckets)
        options.command(lake, options)
    except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0


def _run_compact(lake: Lake, _: argparse.Namespace) -> None:
    _print_counts(compact(lake))


def _run_ingest(lake: Lake, options: argparse.Namespace) -> None:
    _print_counts(
        ingest(lake, load_logs(lake.spark, options.logs), options.since, options.until)
    )


def _run_sync(lake: Lake, options: argparse.Namespace) -> None:
    _print_counts(asdict(sync(lake, load_logs(lake.spark, options.logs))))


def _run_rebuild(lake: Lake, options: argparse.Namespace) -> None:
    for table_name in options.table or TYPED_TABLE_SCHEMAS:
        if options.changed_months:
            changes = refresh(lake, table_name).orderBy("year", "month")
            print(table_name)
            changes.show(changes.count())
        else:
            _print_counts(rebuild(lake, [table_name]))


def _run_retire(lake: Lake, options: argparse.Namespace) -> None:
    if options.adopt or options.adopt_until:
        _print_counts(adopt(lake, options.adopt_until))
    with lake.scratch("retirement") as scratch:
        plan = plan_retirement(lake, scratch)
        if options.output:
            plan.write.parquet(options.output)
        file_counts = dict(plan.groupBy("is_retirable").count().collect())
    _print_counts(
        {
            "files_retirable": file_counts.get(True, 0),
            "files_needed": file_counts.get(False, 0),
        }
    )


def _verify(lake: Lake, options: argparse.Namespace) -> None:
    with lake.scratch("verify") as scratch:
        invalid_records = scratch.materialize(
            verify(lake, payloads=not options.keys_only)
        )
        if options.output:
            invalid_records.write.parquet(options.output)
        counts = dict(invalid_records.groupBy("problem").count().collect())
    _print_counts(counts or {"faults": 0})
    if counts:
        raise ValueError(f"the raw tables have {sum(counts.values())} faulty records")


def _run_repair(lake: Lake, options: argparse.Namespace) -> None:
    repairs = repair(
        lake, load_logs(lake.spark, options.logs) if options.logs else None
    )
    for category, counts in repairs.items():
        _print_counts(
            {f"{category} {name}": count for name, count in asdict(counts).items()}
        )
    if unrepaired_count := sum(counts.left for counts in repairs.values()):
        raise ValueError(
            f"{unrepaired_count} faulty records have no source to be restored from"
        )


def _run_history(lake: Lake, options: argparse.Namespace) -> None:
    landing_history(lake, options.category).sort("landing", ascending=False).show(
        options.rows
    )


def _run_rollback(lake: Lake, options: argparse.Namespace) -> None:
    _print_counts(asdict(roll_back(lake, options.category, options.to)))


def _run_vacuum(lake: Lake, options: argparse.Namespace) -> None:
    _print_counts(vacuum(lake, options.max_dead_share))


def _run_upgrade(lake: Lake, _: argparse.Namespace) -> None:
    _print_counts(upgrade(lake))


def _run_query(lake: Lake, options: argparse.Namespace) -> None:
    result = run_sql(lake, options.sql)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _print_counts(counts: dict[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name}: {count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridelake", description=__doc__)
    parser.add_argument("--root", required=True, help="the lake's folder or URI")
    parser.add_argument(
        "--file-root", help="where the raw files lie, if not under the root"
    )
    parser.add_argument(
        "--buckets", type=int, help="cut a new lake's days into so many buckets"
    )
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "compact", help="copy small raw files into the raw tables"
    )
    subparser.set_defaults(command=_run_compact)

    subparser = subparsers.add_parser(
        "ingest", help="land the service logs for a range of local days"
    )
    subparser.add_argument(
        "--logs", required=True, help="the folder that holds the three logs"
    )
    subparser.add_argument(
        "--since", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    subparser.add_argument(
        "--until", type=date.fromisoformat, help="YYYY-MM-DD, by default today"
    )
    subparser.set_defaults(command=_run_ingest)

    subparser = subparsers.add_parser(
        "sync", help="land what is new in the logs and refresh the tables"
    )
    subparser.add_argument(
        "--logs", required=True, help="the folder that holds the three logs"
    )
    subparser.set_defaults(command=_run_sync)

    subparser = subparsers.add_parser(
        "rebuild", help="rebuild typed tables from the raw layer"
    )
    subparser.add_argument(
        "--table", action="append", choices=TYPED_TABLE_SCHEMAS, help="by default all"
    )
    subparser.add_argument(
        "--changed-months", action="store_true", help="redo only what changed"
    )
    subparser.set_defaults(command=_run_rebuild)

    subparser = subparsers.add_parser(
        "retire", help="find the raw files that the lake can do without"
    )
    adopt_group = subparser.add_mutually_exclusive_group()
    adopt_group.add_argument(
        "--adopt", action="store_true", help="first claim all their records"
    )
    adopt_group.add_argument(
        "--adopt-until", type=date.fromisoformat, help="or those up to this day"
    )
    subparser.add_argument(
        "--output", help="write a row per file to this new Parquet folder"
    )
    subparser.set_defaults(command=_run_retire)

    subparser = subparsers.add_parser(
        "verify", help="hold the raw tables against their change feeds"
    )
    subparser.add_argument(
        "--keys-only", action="store_true", help="do not read any payload"
    )
    subparser.add_argument(
        "--output", help="write a row per fault to this new Parquet folder"
    )
    subparser.set_defaults(command=_verify)

    subparser = subparsers.add_parser(
        "repair", help="restore faulty records from logs and files"
    )
    subparser.add_argument("--logs", help="the folder that holds the three logs")
    subparser.set_defaults(command=_run_repair)

    subparser = subparsers.add_parser(
        "history", help="show what the last landings of a raw table did"
    )
    subparser.add_argument("category", choices=CATEGORIES)
    subparser.add_argument(
        "--rows", type=int, default=100, help="how many landings to print"
    )
    subparser.set_defaults(command=_run_history)

    subparser = subparsers.add_parser(
        "rollback", help="undo the last landings of a raw table"
    )
    subparser.add_argument("category", choices=CATEGORIES)
    subparser.add_argument(
        "--to", required=True, type=int, help="the last landing to keep"
    )
    subparser.set_defaults(command=_run_rollback)

    subparser = subparsers.add_parser(
        "vacuum", help="free the space of replaced raw records"
    )
    subparser.add_argument(
        "--max-dead-share",
        type=float,
        default=0.2,
        help="the share that a day may keep",
    )
    subparser.set_defaults(command=_run_vacuum)

    subparser = subparsers.add_parser(
        "upgrade", help="number the landings of older raw tables"
    )
    subparser.set_defaults(command=_run_upgrade)

    subparser = subparsers.add_parser(
        "query", help="run Spark SQL over the typed tables"
    )
    subparser.add_argument("sql")
    subparser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )
    subparser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparser.set_defaults(command=_run_query)
    return parser
