"""Compare URL filter verdicts with a brute-force match of every rule against every URL."""

import itertools
import re
from importlib import resources

import pyarrow as pa
import pytest

from hearthbook.llm import queries
from hearthbook.llm.url_filter import apply_url_rules
from tests.llm.corpus import pages, table, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

HOSTS = [
    "org",
    "a.org",
    "ba.org",
    "b.a.org",
    "x.y.z.b.a.org",
    "A.Org",
    "É.org",
    "a.org.",
    ".org",
    "",
]
PATHS = ["", "/", "/a", "/ab", "/A", "/a/b/c", "/é😀/"]
URLS = [
    *(f"https://{host}{path}" for host in HOSTS for path in PATHS),
    *(None, None, "", "a.org/a", "://a.org?/a", "x://a.org/a#/b", "x://a.org:80/a"),
    *(
        "/go?to=http://a.org/a\nb?c://d",
        "http://" + "a." * 5000 + "org/" + "a" * 100_000,
    ),
]
RULES = [
    (host, path, verdict)
    for (host, path), verdict in zip(
        itertools.islice(itertools.product(HOSTS[:4] + HOSTS[5:7], PATHS), 0, None, 2),
        itertools.cycle(["allow", "block", "block"]),
    )
]


def rules(spark, rows):
    return table(spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string())


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def brute_force_match_rules(url, rule_rows):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matching_rules = [
        (
            len(suffix + prefix),
            verdict == "block",
            len(suffix),
            lower(suffix) + prefix,
            verdict,
        )
        for suffix, prefix, verdict in rule_rows
        if f".{lower(host)}".endswith(f".{lower(suffix)}") and path.startswith(prefix)
    ]
    return lower(host), path, *max(matching_rules, default=(None, "block"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_verdicts_match_brute_force(spark, prefix_bytes):
    # With one-byte prefixes, nearly every lookup expression collides with an unrelated rule.
    rule_rows = [*RULES, RULES[0], ("a.org", "/", "allow"), ("a.org", "/", "block")]
    rule_rows += [(f"site{i}.net", "/", "allow") for i in range(1000)]
    input_df = with_conflicting_columns(
        pages(spark, [(None, url, None) for url in URLS])
    )
    ignored_rules = [(None, "/", "allow"), ("", "", "allow"), ("org", "/a/b/c", None)]
    result_df = apply_url_rules(
        input_df, rules(spark, rule_rows + ignored_rules), "block", prefix_bytes
    )
    assert result_df.columns == [*input_df.columns, "host", "path", "rule", "verdict"]
    actual = collect_sorted_rows(result_df, "url", "host", "path", "rule", "verdict")
    assert len(actual) == len(URLS)
    assert [row[1:] for row in actual] == [
        brute_force_match_rules(row[0], rule_rows) for row in actual
    ]


def test_empty_tables_and_invalid_rules(spark):
    page_df = pages(spark, [(1, "http://a.org/", None)]).selectExpr(
        "*", "1 AS host", "2 AS verdict"
    )
    assert collect_sorted_rows(
        apply_url_rules(page_df, rules(spark, [])), "host", "verdict"
    ) == [("a.org", "allow")]
    assert apply_url_rules(pages(spark, []), rules(spark, RULES)).isEmpty()
    for invalid_rule in [("org", "/", "deny"), ("org", "a", "block")]:
        with pytest.raises(ValueError, match="must allow or block"):
            apply_url_rules(page_df, rules(spark, [invalid_rule]))


def test_query_matches_sql_without_python_udfs(spark, sample_dir, capsys):
    result_df = queries.url_verdicts(spark, sample_dir)
    sql = resources.files("hearthbook.llm").joinpath("url_verdicts.sql").read_text()
    assert assert_matches_sql(result_df, sample_dir, sql) > 0
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop|html", capsys.readouterr().out
    )
