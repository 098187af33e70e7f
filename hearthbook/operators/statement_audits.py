"""Pre-load data quality checks that show what a statement load would store or lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.binding import with_columns_no_pushdown
from hearthbook.functions.dates import parse_timestamp
from hearthbook.operators.duplicates import ACCOUNT_KEY, FINGERPRINT_KEY
from hearthbook.operators.skew import lookup_join, skew_join
from hearthbook.operators.statements import parse_typed_value
from hearthbook.sources.scratch import materialize
from hearthbook.sources.specs import DATETIME, TEXT


def infer_table_schemas(headers: DataFrame) -> DataFrame:
    """Infer the schema of each household's account table from its first statement."""
    return (
        _first_headers(headers)
        .selectExpr(
            *ACCOUNT_KEY,
            "first.file_id",
            "concat(array('unique_hash', 'Tags', 'created'), first.names) AS names",
            f"concat(array('{TEXT}', '{TEXT}', '{DATETIME}'), first.types) AS types",
        )
        .selectExpr("*", "posexplode(arrays_zip(names, types)) AS (place, column)")
        .selectExpr(
            *ACCOUNT_KEY,
            "place + 1 AS column_no",
            "column.names AS column_name",
            "column.types AS declared_type",
            "file_id",
        )
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Find statements whose columns differ from those of their account's first statement."""
    headers = materialize(headers)
    return (
        lookup_join(headers, _first_headers(headers), ACCOUNT_KEY, "inner")
        .filter("names != first.names")
        .selectExpr(
            "file_id",
            *ACCOUNT_KEY,
            "first.file_id AS first_file_id",
            """CASE WHEN size(names) != size(first.names) THEN 'resized'
                    WHEN sort_array(names) = sort_array(first.names) THEN 'reordered'
                    ELSE 'renamed' END AS drift""",
            "array_except(names, first.names) AS added_columns",
            "array_except(first.names, names) AS lost_columns",
        )
    )


def profile_cell_parsing(cells: DataFrame) -> DataFrame:
    """Count missing cells, unparseable cells and distinct parsed values per statement column."""
    column_key = ["account", "column_name", "declared_type"]
    typed = with_columns_no_pushdown(
        cells, value=parse_typed_value(F.col("declared_type"), F.col("raw_value"))
    )
    values = typed.selectExpr(
        *column_key,
        """coalesce(value.text, CAST(value.amount AS string),
                    CAST(unix_seconds(value.instant) AS string)) AS cleaned""",
        "if(cleaned IS NULL, raw_value, NULL) AS unreadable",
    )
    most_common_unparseable = (
        "min(nvl2(unreadable, struct(-n, unreadable), NULL)).unreadable"
    )
    return (
        values.groupBy(*column_key, "cleaned", "unreadable")
        .agg(F.expr("count(*) AS n"))
        .groupBy(*column_key)
        .agg(
            F.expr("sum(n) AS n_cells"),
            F.expr(
                "sum(if(cleaned IS NULL AND unreadable IS NULL, n, 0)) AS n_missing"
            ),
            F.expr("sum(nvl2(unreadable, n, 0)) AS n_unreadable"),
            F.expr("count(cleaned) AS n_distinct"),
            F.expr(f"{most_common_unparseable} AS commonest_unreadable"),
        )
    )


def find_fingerprint_collisions(records: DataFrame) -> DataFrame:
    """Find fingerprints shared by different identities that concatenate to the same string.

    ``file_id`` and ``record_no`` locate the first row that would be wrongly tagged as a duplicate.
    """
    # The fingerprint determines the concatenated string, so value lengths distinguish
    # identities. A string has few parseable splits, so window partitions stay small.
    identities = records.groupBy(
        *FINGERPRINT_KEY,
        F.expr("array_join(transform(identity, v -> octet_length(v)), ' ')"),
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("min(struct(arrived_at, file_id, record_no)) AS arrival"),
    )
    arrival_window = Window.partitionBy(*FINGERPRINT_KEY).orderBy("arrival")
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        identities.select(
            *FINGERPRINT_KEY,
            F.sum("n").over(full_window).alias("n_rows"),
            F.count("*").over(full_window).alias("n_identities"),
            "arrival.file_id",
            "arrival.record_no",
            F.row_number().over(arrival_window).alias("identity_no"),
        )
        .filter("identity_no = 2")
        .drop("identity_no")
    )


def find_statement_overlaps(records: DataFrame) -> DataFrame:
    """Count shared fingerprints for each pair of overlapping statements within an account.

    Fingerprints that occur in the same set of files (compared by a 128-bit digest) are
    pre-aggregated into one weighted group. For copies of a statement, the self-join then
    produces one row per reported pair rather than one per pair and record.
    """
    fingerprints = materialize(
        records.select(*FINGERPRINT_KEY, "file_id", "arrived_at").distinct()
    )
    digest = [
        F.expr(f"bit_xor(xxhash64({seed}, file_id)) AS files_{seed}") for seed in (1, 2)
    ]
    fingerprint_groups = (
        fingerprints.groupBy(*FINGERPRINT_KEY)
        .agg(F.expr("count(*) AS n_files"), *digest)
        .filter("n_files > 1")
        .groupBy(*ACCOUNT_KEY, "files_1", "files_2")
        .agg(F.expr("min(unique_hash) AS unique_hash"), F.expr("count(*) AS weight"))
    )
    counts_by_file = fingerprints.groupBy("household_id", "file_id").agg(
        F.expr("count(*) AS n_prints")
    )
    group_files = lookup_join(
        fingerprints, fingerprint_groups, FINGERPRINT_KEY, "inner"
    )
    group_files = materialize(
        lookup_join(
            group_files, counts_by_file, ["household_id", "file_id"]
        ).selectExpr(
            *FINGERPRINT_KEY,
            "weight",
            "struct(arrived_at, file_id, n_prints) AS earlier",
        )
    )
    later_files = group_files.selectExpr(*FINGERPRINT_KEY, "earlier AS later")
    return (
        skew_join(group_files, later_files, FINGERPRINT_KEY)
        .filter("earlier < later")
        .groupBy(
            F.expr("earlier.file_id AS earlier_file_id"),
            F.expr("later.file_id AS later_file_id"),
            *ACCOUNT_KEY,
        )
        .agg(
            F.expr("sum(weight) AS n_shared"),
            F.expr("max(earlier.n_prints) AS n_earlier"),
            F.expr("max(later.n_prints) AS n_later"),
        )
        .selectExpr("*", "n_shared = n_later AS fully_repeated")
    )


def find_month_rule_errors(cells: DataFrame, zone: str) -> DataFrame:
    """Find date cells that parse differently under the month rule and the actual time ``zone``."""
    dates = cells.filter(f"declared_type = '{DATETIME}' AND raw_value IS NOT NULL")
    parsed = with_columns_no_pushdown(
        dates.select(
            "file_id", "record_no", "column_name", "raw_value", "date_formats"
        ),
        rule_instant=parse_timestamp("raw_value", None, F.col("date_formats")),
        zone_instant=parse_timestamp("raw_value", zone, F.col("date_formats")),
    ).drop("date_formats")
    return parsed.filter("rule_instant != zone_instant").selectExpr(
        "*", "unix_seconds(rule_instant) - unix_seconds(zone_instant) AS error_seconds"
    )


def _first_headers(headers: DataFrame) -> DataFrame:
    first_header = F.expr("min(struct(arrived_at, file_id, names, types)) AS first")
    return headers.groupBy(*ACCOUNT_KEY).agg(first_header)
