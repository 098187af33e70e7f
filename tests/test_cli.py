"""End-to-end CLI test using synthetic input files."""

import pytest

from hearthbook.cli import main
from tests.support import collect_sorted_rows

RULES = """{"amexsv": {"headers": ["Type", "Amount", "Date"],
                       "column_types": {"Date": "DATETIME", "Amount": "NUMERIC"}}}"""


def test_cli_end_to_end(spark, tmp_path, capsys):
    def write_file(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    def run_cli(command, *args):
        assert main([command, str(tmp_path / "warehouse"), *args]) == 0
        return capsys.readouterr().out

    run_cli("configure", write_file("rules.json", RULES))
    duplicates_csv = write_file("jan[1].csv", "Wire Fee,-$12,1/15/2024\n" * 2)
    assert "amexsv/jan[1].csv" in run_cli("load", "amexsv", duplicates_csv)
    with pytest.raises(SystemExit, match="a quote is never closed"):
        run_cli("load", "amexsv", write_file("cut.csv", '"Wire'))
    assert "Wire Fee" in run_cli("refresh")
    run_cli(
        "categorize",
        write_file("labels.csv", "merchant_id,category\nWire Fee,Fees\nUnknown,X\n"),
    )
    assert "Fees" in run_cli("sql", "SELECT tx_category FROM all_transactions")

    run_cli("query", "rolling_spend", "--output", str(tmp_path / "report"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "spend_7d"
    ) == [(12,)]

    assert "restored" in run_cli("restore")
    assert "24.0000" in run_cli("query", "top_merchants", "count=1")
    assert "Wire Fee" not in run_cli("query", "top_merchants", "count=0")
    with pytest.raises(SystemExit, match="takes count, not size"):
        run_cli("query", "top_merchants", "size=1")
    run_cli(
        "tag",
        write_file("tags.csv", "source_table,row_id,tags\nbank_rows,1,duplicate\n"),
    )
    assert "12.0000" in run_cli("query", "top_merchants")
