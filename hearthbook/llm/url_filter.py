"""URL allowlists and blocklists, matched by hash prefix in native Spark SQL.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule
could match. These are equi-joined to the rules on a four-byte SHA-256 prefix, so a list
of any size needs only one join. Candidate matches are verified against the full digests.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.skew import lookup_join

VERDICTS = ("allow", "block")
MAX_RULE_LENGTH = 8192

_URL_PARTS = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of each row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule wins; ties go to block rules, then to
    the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null rule path is treated as empty, and rules without a host or a verdict are ignored. Rules
    are deduplicated. Each row of ``pages`` is returned exactly once, with its other columns.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default must be allow or block, and a prefix has 1 to 7 bytes."
        )
    normalized_rules = _normalize_rules(rules)
    depths, lengths = _collect_rule_lengths(normalized_rules)

    def extract_url_part(group: int) -> Column:
        return F.coalesce(F.regexp_extract("url", _URL_PARTS, group), F.lit(""))

    # Matching depends only on these parts of a URL, so evaluate each distinct pair once.
    join_keys = {
        "host_end": F.substring_index("page.host", ".", -max(depths)),
        "path_start": F.substring("page.path", 1, max(lengths)),
    }
    parsed = (
        pages.drop("rule", "verdict")
        .withColumns(
            {"host": _ascii_lower(extract_url_part(1)), "path": extract_url_part(2)}
        )
        .select(F.struct("*").alias("page"))
        .withColumns(join_keys)
    )
    expressions = _expand_lookup_expressions(
        parsed.select(*join_keys).distinct(), depths, lengths
    )
    best_matches = (
        _with_hash_prefix(expressions, "expression", prefix_bytes)
        .join(_with_hash_prefix(normalized_rules, "rule", prefix_bytes), "prefix")
        # Use startswith because Spark would add the full digests to the join key for an equality.
        .filter(F.startswith("expression_digest", "rule_digest"))
        .groupBy(*join_keys)
        .agg(
            F.expr(
                "max(struct(length(rule), verdict = 'block', depth, rule, verdict)) AS best"
            )
        )
    )
    return lookup_join(parsed, best_matches, list(join_keys)).select(
        "page.*",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit(""))
    has_valid_parts = F.substring(path, 1, 1).isin("", "/") & ~F.col("host").contains(
        "/"
    )
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .select(
            F.concat(_ascii_lower(F.col("host")), path).alias("rule"),
            F.size(F.split("host", r"\.")).alias("depth"),
            F.length(path).alias("path_length"),
            "verdict",
            (has_valid_parts & F.col("verdict").isin(*VERDICTS)).alias(
                "is_well_formed"
            ),
        )
        .distinct()
    )


def _collect_rule_lengths(normalized_rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and collect their distinct host depths and path lengths.

    The size of each list is bounded by ``MAX_RULE_LENGTH``.
    """
    is_valid = F.col("is_well_formed") & (F.length("rule") <= MAX_RULE_LENGTH)
    depths, lengths, invalid_rule = normalized_rules.agg(
        F.collect_set(F.when(is_valid, F.col("depth"))),
        F.collect_set(F.when(is_valid, F.col("path_length"))),
        F.min(F.when(~is_valid, F.col("rule"))),
    ).first()
    if invalid_rule is not None:
        raise ValueError(
            f"The rule {invalid_rule[:80]!r} must allow or block, have a path that starts with '/', "
            f"and be at most {MAX_RULE_LENGTH} characters long."
        )
    return sorted(depths) or [1], sorted(lengths) or [0]


def _expand_lookup_expressions(
    urls: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    host_suffixes = f"""array_distinct(transform(
        array({", ".join(map(str, depths))}), depth -> substring_index(host_end, '.', -depth)))"""
    path_prefixes = f"""transform(
        filter(array({", ".join(map(str, lengths))}), n -> n <= length(path_start)),
        n -> left(path_start, n))"""
    return (
        urls.selectExpr("*", f"explode({host_suffixes}) AS host_suffix")
        .selectExpr("*", f"explode({path_prefixes}) AS path_prefix")
        .selectExpr(
            "host_end", "path_start", "host_suffix || path_prefix AS expression"
        )
    )


def _with_hash_prefix(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    digest_col = f"{column}_digest"
    prefix = F.conv(F.hex(F.substring(digest_col, 1, prefix_bytes)), 16, 10).cast(
        "long"
    )
    return df.withColumn(digest_col, F.unhex(F.sha2(column, 256))).withColumn(
        "prefix", prefix
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
