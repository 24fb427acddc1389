"""Run lake jobs from a scheduler or ``spark-submit``. Results are printed as JSON."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from varve import shop
from varve.lake import Lake, MergeRulesChangedError
from varve.operators.merge import BatchRejectedError
from varve.plans.bootstrap import DEFAULT_LATE_RATE
from varve.plans.catalog import ViewNameConflictError, publish_statement, run_sql
from varve.plans.compaction import compact_closed_months
from varve.plans.erasure import erase_customers
from varve.plans.full_run import MONTH, BatchSpan, run_full_pipeline
from varve.plans.load import load_days
from varve.plans.publish import publish_gold, refresh_daily_sales
from varve.plans.rebuild import rebuild_silver
from varve.plans.reconcile import ReconciliationError, reconcile
from varve.plans.recovery import find_damaged_partitions, recover
from varve.plans.repair import repair_orders
from varve.plans.withdrawal import withdraw_drop
from varve.session import start_session
from varve.sources.snapshot import Snapshot
from varve.sources.table import TableCorruptedError
from varve.streaming.catch_up import catch_up
from varve.streaming.hourly_status import follow_hourly_status
from varve.streaming.item_matching import follow_item_matches
from varve.streaming.overdue import follow_overdue_orders
from varve.streaming.sales import follow_category_monthly, follow_daily_sales

_MERGE_RULE_SETS = {
    "by-month": shop.ENTITIES,
    "follow-moves": shop.ENTITIES_WITH_PARTITION_MOVES,
    "life-cycle": shop.SNAPSHOT_ENTITIES,
}
_STREAMED_TABLES = {
    shop.DAILY_SALES.name: follow_daily_sales,
    shop.CATEGORY_MONTHLY.name: follow_category_monthly,
    shop.HOURLY_STATUS.name: follow_hourly_status,
    shop.OVERDUE_ORDERS.name: follow_overdue_orders,
    shop.ITEM_MATCHES.name: follow_item_matches,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 on a rejected batch, corruption, conflict or mismatch."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    lake = Lake(start_session(args.master), args.lake, _MERGE_RULE_SETS.get(args.rules))
    if args.screen:
        lake.entities["orders"] = replace(
            lake.entities["orders"], fault=shop.ORDER_VALIDATION_EXPR
        )
    if args.job is not _cmd_run and not lake.exists():
        parser.error(f"there is no lake at {lake.folder}")
    try:
        result = args.job(lake, args)
    except (
        BatchRejectedError,
        ViewNameConflictError,
        ReconciliationError,
        MergeRulesChangedError,
        TableCorruptedError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, indent=2, default=str))
    return 0


def _cmd_run(lake: Lake, args: Namespace) -> dict:
    """Build a complete lake from a snapshot or an archived feed, and reconcile it."""
    result = run_full_pipeline(
        lake.spark,
        args.source,
        lake.folder,
        args.late_rate,
        strict=args.strict,
        span=args.span,
        feed_folder=args.feed,
        check_rebuild=args.check_rebuild,
    )
    return result.report.details() | {
        "reconciliation": _collect_as_dicts(result.reconciliation)[0]
    }


def _cmd_load(lake: Lake, args: Namespace) -> dict:
    """Load landed files into bronze and silver by arrival day."""
    return load_days(lake, args.days or None, batch_days=args.batch_days).details()


def _cmd_catch_up(lake: Lake, _: Namespace) -> dict:
    """Stream all newly landed files into bronze and silver."""
    return catch_up(lake).details()


def _cmd_follow(lake: Lake, args: Namespace) -> None:
    """Incrementally update one gold table from the stream of landed files."""
    _STREAMED_TABLES[args.table](lake)


def _cmd_publish(lake: Lake, _: Namespace) -> dict:
    """Recompute the gold sales tables from silver and overwrite them."""
    return publish_gold(lake)


def _cmd_refresh(lake: Lake, _: Namespace) -> dict:
    """Recompute gold daily sales for months with changed orders."""
    return {"months": refresh_daily_sales(lake)}


def _cmd_rebuild(lake: Lake, _: Namespace) -> dict:
    """Rebuild silver from the full bronze history."""
    return {"rebuilt": rebuild_silver(lake)}


def _cmd_compact(lake: Lake, _: Namespace) -> dict:
    """Compact closed months in bronze into monthly files."""
    return {
        name: _collect_as_dicts(months)
        for name, months in compact_closed_months(lake).items()
    }


def _cmd_reconcile(lake: Lake, args: Namespace) -> dict:
    """Reconcile silver and gold against a snapshot."""
    orders = Snapshot(lake.spark, args.source).table("orders")
    return _collect_as_dicts(reconcile(lake, orders, args.strict))[0]


def _cmd_repair(lake: Lake, args: Namespace) -> dict:
    """Repair silver orders to match a snapshot."""
    repairs = repair_orders(lake, Snapshot(lake.spark, args.source).table("orders"))
    return dict(repairs.groupBy("action").count().collect())


def _cmd_recover(lake: Lake, _: Namespace) -> dict:
    """Restore silver partitions that are missing or incomplete after a crash."""
    restored = recover(lake)
    if still_damaged := find_damaged_partitions(lake):
        raise TableCorruptedError(
            f"restored {restored}; other tables are still damaged: {still_damaged}"
        )
    return {"restored": restored}


def _cmd_withdraw(lake: Lake, args: Namespace) -> dict:
    """Roll back one day's batch from silver and gold."""
    return dict(withdraw_drop(lake, args.day).groupBy("action").count().collect())


def _cmd_erase(lake: Lake, args: Namespace) -> list[dict]:
    """Erase customers from bronze and silver, and anonymize their orders."""
    return _collect_as_dicts(
        erase_customers(lake, lake.spark.read.parquet(args.ids).select("customer_id"))
    )


def _cmd_sql(lake: Lake, args: Namespace) -> dict | None:
    """Run a SQL statement against the silver.* and gold.* views, and show or publish the result."""
    if args.publish_as:
        return {
            "rows": publish_statement(
                lake, args.publish_as, args.statement, *args.databases
            )
        }
    return run_sql(lake, args.statement, *args.databases).show(
        args.rows, truncate=False
    )


def _parse_span(text: str) -> BatchSpan:
    return MONTH if text == MONTH else int(text)


def _collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="varve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, source: bool = False, rules: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, rules=None, screen=False)
        command.add_argument("--lake", required=True, help="the lake's folder")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        if source:
            command.add_argument(
                "--source", required=True, help="the snapshot's folder"
            )
        if rules:
            command.add_argument(
                "--rules", choices=_MERGE_RULE_SETS, help="by default the lake's own"
            )
            command.add_argument(
                "--screen", action="store_true", help="leave bad orders in bronze"
            )
        return command

    run_parser = add_command("run", _cmd_run, source=True)
    run_parser.add_argument("--late-rate", type=float, default=DEFAULT_LATE_RATE)
    run_parser.add_argument(
        "--span",
        type=_parse_span,
        help="the days in a batch, or 'month'; by default all",
    )
    run_parser.add_argument(
        "--feed", help="an archived feed to land instead of the snapshot's history"
    )
    run_parser.add_argument(
        "--check-rebuild", action="store_true", help="compare gold with a rebuild"
    )
    load_parser = add_command("load", _cmd_load, rules=True)
    load_parser.add_argument(
        "days", nargs="*", type=date.fromisoformat, help="by default all landed days"
    )
    load_parser.add_argument(
        "--batch-days", type=int, help="the most days to merge at once"
    )
    add_command("catch-up", _cmd_catch_up, rules=True)
    add_command("follow", _cmd_follow).add_argument("table", choices=_STREAMED_TABLES)
    add_command("publish", _cmd_publish)
    add_command("refresh", _cmd_refresh)
    add_command("rebuild", _cmd_rebuild, rules=True)
    add_command("compact", _cmd_compact)
    for subparser in (
        run_parser,
        add_command("reconcile", _cmd_reconcile, source=True),
    ):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a mismatch"
        )
    add_command("repair", _cmd_repair, source=True)
    add_command("recover", _cmd_recover)
    add_command("withdraw", _cmd_withdraw).add_argument("day", type=date.fromisoformat)
    add_command("erase", _cmd_erase).add_argument(
        "--ids", required=True, help="Parquet with a customer_id"
    )
    sql_parser = add_command("sql", _cmd_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--publish-as", metavar="NAME", help="the gold table to store the result as"
    )
    sql_parser.add_argument(
        "--databases", nargs=2, default=["silver", "gold"], help="where the views go"
    )
    sql_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to show"
    )
    return parser
