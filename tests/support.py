"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hearthbook import build_session
from hearthbook.functions.money import MONEY
from hearthbook.plans.plain_sql import load_sql_queries
from hearthbook.sources.tables import STATEMENT_FILES

SQL = load_sql_queries()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    MONEY: pa.decimal128(18, 4),
}


def create_local_session(checkpoint_dir):
    """Create a small local session, using a time zone far from UTC to expose time zone bugs."""
    return build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "4g",
            # Tests run many different small plans, so the optimising JIT only adds overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


def at(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_arrow_table(table, rows):
    """Build an Arrow table from dicts.

    Timestamps and amounts may be strings. Missing columns are filled with nulls.
    """
    parsers = {"timestamp": at, MONEY: Decimal}
    columns = {}
    for name, dtype in table.columns.items():
        if dtype in _ARROW_TYPES:
            values = [row.get(name) for row in rows]
            if dtype in parsers:
                values = [
                    parsers[dtype](v) if isinstance(v, (str, int)) else v
                    for v in values
                ]
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def create_dataframe(spark, table, rows):
    df = spark.createDataFrame(create_arrow_table(table, rows))
    nested_cols = [name for name in table.columns if name not in df.columns]
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {table.columns[n]}) AS {n}" for n in nested_cols)
    )


def write_tables(data_dir, rows_by_table):
    Path(data_dir).mkdir(exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(
            create_arrow_table(table, rows), Path(data_dir) / f"{table.name}.parquet"
        )
    return str(data_dir)


def stored(account, *rows):
    """Build account rows for household 1 from dicts of column values, with row IDs from 1."""
    defaults = {
        "household_id": 1,
        "account": account,
        "tags": "",
        "created": "2024-12-31",
    }
    return [
        {**defaults, "row_id": row_id, "unique_hash": f"{row_id:064x}", **row}
        for row_id, row in enumerate(rows, 1)
    ]


def make_statement_file(file_id, path, text, **overrides):
    """Build a pending file row for household 1 that arrived ``file_id`` minutes after midnight."""
    arrived_at = f"2025-01-02T{file_id // 60:02}:{file_id % 60:02}:00"
    row = {"file_id": file_id, "household_id": 1, "file_path": path, "csv_text": text}
    return {**row, "arrived_at": arrived_at, **overrides}


def statement_files(spark, *files):
    return create_dataframe(spark, STATEMENT_FILES, files)


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as tuples in row order, with timestamps in UTC."""
    table = (
        result
        if isinstance(result, pa.Table)
        else result.select(*columns or ["*"]).toArrow()
    )
    normalized_columns = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def collect_sorted_rows(result, *columns):
    """Return the output of ``collect_rows``, sorted with nulls first."""
    return sorted(collect_rows(result, *columns), key=_sort_key)


def run_sql(data_dir, text):
    """Run DuckDB SQL over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(text).to_arrow_table()


def assert_matches_sql(result_df, data_dir, text):
    expected = run_sql(data_dir, text)
    assert result_df.columns == expected.column_names
    actual_rows = collect_sorted_rows(result_df)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    return value is not None, value
