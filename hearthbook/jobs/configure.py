"""Per-account configuration for parsing statements and mapping them to the ledger."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import check_date_format, parse_timestamp
from hearthbook.jobs.stored_ledger import rebuild_if_stored
from hearthbook.operators.account_rows import with_mapped_roles
from hearthbook.sources.specs import (
    Rules,
    built_in_rules,
    ledger_mappings,
    mappings_to_rows,
    specs_from_rules,
)
from hearthbook.sources.tables import ACCOUNT_SPECS, LEDGER_MAPPINGS, OTHER_ROWS
from hearthbook.sources.warehouse import Warehouse


def account_specs(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's account specs, falling back to the built-in ones."""
    if warehouse.has(ACCOUNT_SPECS):
        return warehouse.read(ACCOUNT_SPECS)
    return specs_from_rules(warehouse.spark, built_in_rules())


def configure(warehouse: Warehouse, rules: Rules) -> None:
    """Validate and upsert the rules for the given accounts, leaving other accounts unchanged.

    Load rules apply only to future loads. Ledger mappings also apply to rows already loaded.
    """
    spark = warehouse.spark
    mappings = ledger_mappings(rules)
    try:
        for mapping in mappings:
            with_mapped_roles(warehouse.read(OTHER_ROWS), mapping)
        for rule in filter(None, rules.values()):
            for pattern in map(check_date_format, rule.get("date_formats") or ()):
                spark.range(1).select(
                    parse_timestamp(F.lit("1"), formats=F.lit([pattern]))
                ).first()
    except PySparkException as error:
        raise ValueError(f"The rules cannot be applied: {error}") from error

    is_other_account = ~F.col("account").isin([str(account) for account in rules])
    with warehouse.batch() as batch:
        unchanged_df = account_specs(warehouse).filter(is_other_account)
        batch.replace(
            ACCOUNT_SPECS,
            unchanged_df.union(specs_from_rules(spark, rules)).coalesce(1),
        )
        if mappings or warehouse.has(LEDGER_MAPPINGS):
            unchanged_df = warehouse.read(LEDGER_MAPPINGS).filter(is_other_account)
            batch.replace(
                LEDGER_MAPPINGS,
                unchanged_df.union(mappings_to_rows(spark, mappings)).coalesce(1),
            )
            rebuild_if_stored(batch)
