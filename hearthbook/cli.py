"""Command-line interface for loading statements, maintaining merchants and running queries."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs import load, merchants, repairs, service, stored_ledger, views
from hearthbook.jobs.configure import configure
from hearthbook.operators import providers
from hearthbook.operators.enrichment import BATCH_SIZE
from hearthbook.plans.catalog import discover_queries
from hearthbook.session import build_session
from hearthbook.sources.drop_folder import read_drop_folder
from hearthbook.sources.specs import read_rules
from hearthbook.sources.tables import FILE_MANIFEST, MERCHANT_COLUMNS
from hearthbook.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and show or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hearthbook").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session()
    try:
        warehouse = (Warehouse.create if args.creates else Warehouse)(
            spark, args.warehouse
        )
        result = args.run(warehouse, args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(str(error)) from error
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0


def _configure(warehouse: Warehouse, args: Namespace) -> None:
    """Store the account rules from a YAML or JSON file."""
    configure(warehouse, read_rules(args.rules))


def _load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load one CSV file for one account."""
    manifest_df = load.load_file(
        warehouse,
        args.file,
        args.account,
        args.household,
        use_ignore_list=args.use_ignore_list,
    )
    row = manifest_df.first()
    if row.status != "loaded":
        raise SystemExit(f"{args.file} was not loaded: {row.failure}.")
    return manifest_df.select("file_path", "n_rows", "n_duplicates", "n_rejected")


def _backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load all pending files in a drop folder, refresh merchants, and list files not loaded."""
    files_df = read_drop_folder(warehouse.spark, args.drop_folder, args.household)
    service.process_statements(
        warehouse, files_df, use_ignore_list=args.use_ignore_list
    )
    not_loaded_df = warehouse.read(FILE_MANIFEST).filter("status != 'loaded'")
    return not_loaded_df.select("household_id", "file_path", "status", "failure")


def _serve(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill a drop folder, then continuously load new files as they arrive."""
    service.serve(
        warehouse,
        args.drop_folder,
        household_id=args.household,
        every=args.every,
        provider=args.provider
        and providers.from_function(pkgutil.resolve_name(args.provider)),
        use_ignore_list=args.use_ignore_list,
    ).awaitTermination()


def _refresh(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Insert new merchants from the ledger into the merchant table."""
    return merchants.refresh_merchants(warehouse).select("merchant_id", "tx_category")


def _categorize(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Set manual categories from a CSV file with the columns merchant_id and category."""
    categories_df = warehouse.spark.read.csv(args.file, header=True, escape='"')
    return merchants.set_categories(warehouse, categories_df).select(
        "merchant_id", "category"
    )


def _label(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Label uncategorised merchants using the first TEXT=CATEGORY rule matching their name."""
    return merchants.categorize_by_rules(warehouse, args.rules).select(
        "merchant_id", "category"
    )


def _tag(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Set tags on stored rows from a CSV file with the columns source_table, row_id and tags."""
    return repairs.set_tags(
        warehouse, warehouse.spark.read.csv(args.file, header=True, escape='"')
    )


def _restore(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Restore legitimate repeat purchases that were tagged as duplicates."""
    return repairs.restore_hidden_purchases(warehouse, args.tag)


def _repair_names(warehouse: Warehouse, _: Namespace) -> None:
    """Merge merchant names that differ only in whitespace, across the warehouse."""
    repairs.repair_merchant_names(warehouse)


def _enrich(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Fetch the location, phone number, URL and category of pending merchants from a provider."""
    provider = providers.from_function(
        pkgutil.resolve_name(args.provider), args.concurrency
    )
    return merchants.enrich_merchants(
        warehouse, provider, batch_size=args.batch_size, budget=args.budget
    ).select(*MERCHANT_COLUMNS)


def _store_ledger(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the materialized ledger."""
    stored_ledger.update_ledger(warehouse, rebuild=args.rebuild)


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run SQL over the ledger, the account views and the stored tables."""
    return views.run_sql(warehouse, args.text)


def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a named query without modifying the warehouse."""
    query = discover_queries()[args.name]
    defaults = {
        name: param.default
        for name, param in list(signature(query).parameters.items())[2:]
    }
    if unknown := [name for name, _ in args.arguments if name not in defaults]:
        raise ValueError(
            f"{args.name} takes {', '.join(defaults) or 'nothing'}, not {unknown[0]}."
        )
    kwargs = {
        name: _parse_as_type_of(defaults[name], text) for name, text in args.arguments
    }
    return query(warehouse.spark, args.warehouse, **kwargs)


def _parse_as_type_of(default: object, text: str) -> object:
    """Parse an argument as its default's type: naive datetimes as UTC, lists and dicts as JSON."""
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    if isinstance(default, date):
        return date.fromisoformat(text)
    return (
        type(default)(text)
        if isinstance(default, (str, int, float))
        else json.loads(text)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} has no '='")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str, creates: bool = False
    ):
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler, creates=creates)
        for argument in ("warehouse", *arguments):
            sub.add_argument(argument)
        sub.add_argument("--output", help="write the result to this new Parquet folder")
        sub.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        return sub

    def add_load_command(
        name: str, handler: Callable, *arguments: str, household: int | None = None
    ):
        sub = add_command(name, handler, *arguments, creates=True)
        sub.add_argument(
            "--household", type=int, default=household, help="the files' owner"
        )
        sub.add_argument(
            "--use-ignore-list", action="store_true", help="drop listed fingerprints"
        )
        return sub

    add_command("configure", _configure, "rules", creates=True)
    add_load_command("load", _load, "account", "file", household=1)
    add_load_command("backfill", _backfill, "drop_folder")
    serve = add_load_command("serve", _serve, "drop_folder")
    serve.add_argument(
        "--every", default="30 seconds", help="how often to look for files"
    )
    serve.add_argument(
        "--provider", help="module:function to ask about each new merchant"
    )
    add_command("refresh", _refresh)
    add_command("categorize", _categorize, "file")
    add_command("label", _label).add_argument(
        "rules", nargs="+", type=_parse_key_value, metavar="TEXT=CATEGORY"
    )
    add_command("tag", _tag, "file")
    add_command("restore", _restore).add_argument("--tag", default=repairs.RESTORED)
    add_command("repair-names", _repair_names)
    enrich = add_command("enrich", _enrich)
    enrich.add_argument(
        "provider", help="module:function that turns a prompt into a reply"
    )
    enrich.add_argument(
        "--budget", type=int, help="ask about at most this many merchants"
    )
    enrich.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="names per request"
    )
    enrich.add_argument("--concurrency", type=int, help="calls at a time")
    add_command("store-ledger", _store_ledger).add_argument(
        "--rebuild", action="store_true"
    )
    add_command("sql", _sql, "text")
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), help="%(choices)s", metavar="name"
    )
    query.add_argument(
        "arguments", nargs="*", type=_parse_key_value, metavar="NAME=VALUE"
    )
    return parser
