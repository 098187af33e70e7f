"""Tests for statement record and header parsing. Inputs are synthetic, many deliberately malformed."""

import csv
import hashlib
import io
import random

from hearthbook.operators import statements
from hearthbook.sources.specs import built_in_rules, specs_from_rules
from tests.support import (
    collect_sorted_rows,
    run_sql,
    make_statement_file,
    statement_files,
)


def read_with_csv_module(text):
    """Parse CSV text that has no spaces or tabs, returning an empty list if it is malformed."""
    *records, sentinel = filter(
        None, csv.reader(io.StringIO(text + "\nEND", newline=""))
    )
    if sentinel != ["END"] or any(len(record) > len(records[0]) for record in records):
        return []
    return [
        [cell or None for cell in record] + [None] * (len(records[0]) - len(record))
        for record in records
    ]


def test_parser_matches_csv_module_on_random_input(spark):
    rng = random.Random(3)
    bodies = (
        "".join(rng.choices('xé,""\n\r', k=rng.randrange(14))) for _ in range(1400)
    )
    texts = [f"a,b,c\n{body}" for body in bodies]
    files = statement_files(
        spark,
        *(make_statement_file(n, "a/f.csv", text) for n, text in enumerate(texts)),
    )
    expected = [
        (file_id, record_no, cells)
        for file_id, text in enumerate(texts)
        for record_no, cells in enumerate(read_with_csv_module(text), 1)
    ]
    assert (
        collect_sorted_rows(
            statements.scan_records(files), "file_id", "record_no", "cells"
        )
        == expected
    )


def test_large_cells_records_and_files_are_not_truncated(spark):
    files = statement_files(
        spark,
        make_statement_file(1, "a/cell.csv", '"' + 'x""\n' * 200_000 + '"'),
        make_statement_file(2, "a/record.csv", '"x",' * 30_000),
        make_statement_file(3, "a/file.csv", "\n \n".join(map(str, range(1, 20_001)))),
    )
    cell, record, *lines = collect_sorted_rows(
        statements.scan_records(files), "file_id", "record_no", "cells"
    )
    assert cell[2] == ['x"\n' * 200_000]
    assert record[2] == ["x"] * 30_000 + [None]
    assert lines == [(3, number, [str(number)]) for number in range(1, 20_001)]


def test_reports_failure_reason_for_each_malformed_file(spark):
    cases = [
        ("a/f.csv", " \n\t\n", "there is no record"),
        ("a/f.csv", 'A\n"x""', "a quote is never closed"),
        ("a/f.csv", "A,B\n1,2,", "a record is wider than the first"),
        ("a/f.csv", "A,B,A", "a column name is repeated"),
        ("venmo/f.csv", "Title\nSubtitle", "the header record is missing"),
        ("amexsv/f.csv", "1/2/2024,Bonus", "the width is not the configured one"),
        ("a/f.csv", "A,,\n1,2,3", None),
        ("a/f.txt", '"', None),
    ]
    files = statement_files(
        spark, *(make_statement_file(n, *case[:2]) for n, case in enumerate(cases))
    )
    failed_files = statements.find_failed_files(
        files, specs_from_rules(spark, built_in_rules())
    )
    expected = [(file_id, case[2]) for file_id, case in enumerate(cases) if case[2]]
    assert collect_sorted_rows(failed_files, "file_id", "failure") == expected


def test_parses_header_beyond_first_block(spark):
    files = statement_files(
        spark, make_statement_file(1, "a/f.csv", ",,\n" * 39 + ",A ,B\n1,2\n")
    )
    records = statements.parse_named_records(
        files, specs_from_rules(spark, {"a": {"header_row": 40}})
    )
    assert collect_sorted_rows(records, "record_no", "names", "cells") == [
        (41, ["A ", "B"], ["2", None])
    ]


def test_fingerprint_ignores_padding_currency_symbols_and_date_format(spark):
    text = "01/15/2024,Bonus,$12.50\n2024-01-15, Bonus\u00a0,12.5\npending,,-\n"
    files = statement_files(spark, make_statement_file(1, "amexsv/f.csv", text))
    records = statements.get_accepted_records(
        files, specs_from_rules(spark, built_in_rules())
    )
    hash_inputs = [
        "amexsv1705294800Bonus12.5",
        "amexsv1705294800Bonus12.5",
        "amexsvNonenanNone",
    ]
    hashes = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
    assert collect_sorted_rows(records, "record_no", "unique_hash") == list(
        enumerate(hashes, 1)
    )


def test_built_in_rules_match_sample_specs(spark, sample_dir):
    def normalize_specs(specs):
        return [
            (*row[:3], set(row[3]), set(row[4]), *row[5:7])
            for row in collect_sorted_rows(specs)
        ]

    built_in_specs = specs_from_rules(spark, built_in_rules())
    assert normalize_specs(built_in_specs) == normalize_specs(
        run_sql(sample_dir, "FROM account_specs")
    )
