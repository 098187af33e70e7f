"""Merchant metadata enrichment: request batching, retries, reply parsing and auditing.

A *provider* takes a DataFrame of calls (``request_id``, ``call_no``, ``names``, ``prompt``)
and returns it with two additional columns: ``reply_text``, which is null on error, and
``replied``, which is false if the call could not be made yet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.binding import with_columns_no_pushdown
from hearthbook.functions.replies import (
    REPLY_KEYS,
    is_bracketed,
    parse_reply,
    build_prompt,
)
from hearthbook.operators.ordered import number_rows
from hearthbook.operators.skew import lookup_join
from hearthbook.sources.scratch import materialize

BATCH_SIZE = 3
MAX_ATTEMPTS = 3
IS_PENDING = "(city IS NULL AND region IS NULL AND country IS NULL)"

_TERMINAL_STATUS_EXPR = f"""CASE WHEN attempts_used >= {MAX_ATTEMPTS} THEN 'failed'
                      WHEN size(names) = 0 THEN 'emptied' END"""

Provider = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FetchResult:
    """The final status of each request, and all provider calls made for it."""

    outcomes: DataFrame
    calls: DataFrame


def pending_merchants(merchants: DataFrame) -> DataFrame:
    """Return merchants not yet enriched with a location. An empty answer counts as enriched."""
    return merchants.filter(IS_PENDING).select("merchant_id")


def get_next_batch(merchants: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the next batch of pending merchants by name, with the total count as ``n_pending``."""
    pending = pending_merchants(merchants)
    n_pending = F.lit(pending.count()).cast("bigint")
    return (
        pending.orderBy("merchant_id")
        .limit(batch_size)
        .withColumn("n_pending", n_pending)
    )


def select_least_requested(
    pending: DataFrame, replies: DataFrame, limit: int
) -> DataFrame:
    """Select the ``limit`` least-requested merchants, so repeated failures do not block others."""
    call_counts = (
        replies.selectExpr("explode(requested) AS merchant_id")
        .groupBy("merchant_id")
        .count()
    )
    ordered = lookup_join(pending, call_counts, ["merchant_id"]).orderBy(
        "count", "merchant_id"
    )
    return ordered.limit(limit).select("merchant_id")


def batch_requests(pending: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch merchants in name order into requests with ``batch_size`` ``names`` and a ``prompt``.

    Only the last request may contain fewer names.
    """
    if batch_size < 1:
        raise ValueError("A request must hold at least one name.")
    numbered, _ = number_rows(pending.orderBy("merchant_id"), "place")
    return (
        numbered.groupBy(F.expr(f"place DIV {batch_size} + 1 AS request_id"))
        .agg(F.expr("sort_array(collect_list(merchant_id)) AS names"))
        .withColumn("prompt", build_prompt("names"))
    )


def fetch_with_retries(
    requests: DataFrame,
    provider: Provider,
    log_calls: Callable[[DataFrame], None] | None = None,
) -> FetchResult:
    """Call the provider for every request, retrying until each reaches a final status.

    A truncated reply is retried with one fewer name. An error or invalid reply consumes
    one attempt. The final status is ``answered``, ``failed`` (attempts exhausted),
    ``emptied`` (no names left) or ``open`` (the provider has no reply yet).

    Retries run in rounds, bounded by a request's number of names plus attempts. Each
    round is materialized before it is read, so executor loss does not repeat the paid
    calls of completed tasks. Its calls are passed to ``log_calls`` before the next round.
    """
    initial = requests.selectExpr(
        "request_id", "names", "0 AS n_calls", "0 AS attempts_used"
    )
    rounds = [initial.selectExpr("*", f"{_TERMINAL_STATUS_EXPR} AS status")]
    while len(rounds) == 1 or not rounds[-1].filter("status IS NULL").isEmpty():
        rounds.append(
            materialize(_run_attempt(rounds[-1].filter("status IS NULL"), provider))
        )
        if log_calls:
            log_calls(rounds[-1].filter("replied"))
    history = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rounds
    )
    return FetchResult(
        outcomes=history.filter("status IS NOT NULL"), calls=history.filter("replied")
    )


def parse_answers(replies: DataFrame) -> DataFrame:
    """Explode each valid reply into one row per object, keeping the reply's ``requested`` names."""
    items = F.posexplode(parse_reply("reply_text")).alias("place", "item")
    return replies.select("reply_id", "received_at", "requested", items).selectExpr(
        "reply_id", "place + 1 AS item_no", "received_at", "item.*", "requested"
    )


def get_latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answer per merchant, with its log position in the ``answer`` struct."""
    metadata_cols = ", ".join(
        name for name in REPLY_KEYS.values() if name != "merchant_id"
    )
    latest_expr = f"max(struct(struct(received_at, reply_id, item_no) AS answer, {metadata_cols})) AS last"
    return (
        answers.groupBy("merchant_id")
        .agg(F.expr(latest_expr))
        .select("merchant_id", "last.*")
    )


def updated_merchants(merchants: DataFrame, answers: DataFrame) -> DataFrame:
    """Return updated rows for merchants whose latest answer is newer than their stored one."""
    existing = merchants.selectExpr(
        "merchant_id", "category", "tx_category", "answer AS held"
    )
    return (
        get_latest_answers(answers)
        .join(existing, "merchant_id")
        .filter("held IS NULL OR answer > held")
        .select(*merchants.columns)
    )


def audit_replies(replies: DataFrame) -> DataFrame:
    """Report omitted, unrequested and duplicate names for each valid reply."""
    parsed = with_columns_no_pushdown(
        replies, answered=parse_reply("reply_text")["merchant_id"]
    )
    return parsed.filter("answered IS NOT NULL").selectExpr(
        "reply_id",
        "request_id",
        "sort_array(array_except(array_compact(requested), answered)) AS omitted",
        "sort_array(array_except(answered, requested)) AS unrequested",
        "size(answered) - size(array_distinct(answered)) AS n_repeats",
        "size(omitted) + size(unrequested) + n_repeats = 0 AS is_clean",
    )


def _run_attempt(requests: DataFrame, provider: Provider) -> DataFrame:
    """Call the provider once per request. ``status`` is null for requests that need a retry."""
    calls = requests.selectExpr(
        "request_id", "n_calls + 1 AS call_no", "names", "attempts_used"
    )
    validated = with_columns_no_pushdown(
        provider(calls.withColumn("prompt", build_prompt("names"))),
        is_usable=parse_reply("reply_text").isNotNull(),
        is_cut_off=~F.coalesce(is_bracketed("reply_text"), F.lit(True)),
    )
    return validated.selectExpr(
        "* EXCEPT (prompt, names, attempts_used)",
        "names AS requested",
        "slice(names, 1, size(names) - int(is_cut_off)) AS names",
        "call_no - int(NOT replied) AS n_calls",
        "attempts_used + int(replied AND NOT is_usable AND NOT is_cut_off) AS attempts_used",
    ).selectExpr(
        "*",
        f"""CASE WHEN NOT replied THEN 'open'
                 WHEN is_usable THEN 'answered'
                 ELSE {_TERMINAL_STATUS_EXPR} END AS status""",
    )
