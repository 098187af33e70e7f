"""Merchant metadata providers backed by a user-supplied function or a log of earlier replies."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.functions.replies import REPLY_KEYS
from hearthbook.operators.enrichment import Provider, get_latest_answers, parse_answers
from hearthbook.operators.ordered import with_running_aggregates, sum_before
from hearthbook.operators.skew import spread
from hearthbook.session import task_count
from hearthbook.sources.scratch import materialize


def from_function(
    request_fn: Callable[[str], str], concurrency: int | None = None
) -> Provider:
    """Create a provider that calls ``request_fn(prompt)`` on the executors.

    At most ``concurrency`` calls run at a time. ``request_fn`` typically wraps a hosted LLM
    client. An exception counts as one failed attempt for the request and does not fail the job.
    """

    def try_request(prompt: str) -> str | None:
        try:
            reply = request_fn(prompt)
        except Exception as error:
            logging.getLogger("hearthbook.provider").warning(
                "The provider failed: %r", error
            )
            return None
        return reply if isinstance(reply, str) else None

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = [try_request(prompt) for prompt in batch["prompt"].to_pylist()]
            yield batch.append_column("reply_text", pa.array(replies, pa.string()))

    def provider(calls: DataFrame) -> DataFrame:
        schema = StructType(list(calls.schema)).add("reply_text", "string")
        repartitioned = calls.repartition(
            concurrency or task_count(calls.sparkSession), "request_id"
        )
        return repartitioned.mapInArrow(process_batches, schema).withColumn(
            "replied", F.lit(True)
        )

    return provider


def from_logged_answers(replies: DataFrame) -> Provider:
    """Create a provider that returns the latest logged answer per name, omitting unknown names.

    Use it to rebuild a merchant table without new paid calls, regardless of request batching.
    """
    struct_fields = ", ".join(
        f"'{key}', {column}" for key, column in REPLY_KEYS.items()
    )
    answers = get_latest_answers(parse_answers(spread(replies, "reply_id")))
    answer_lookup = materialize(
        answers.selectExpr("merchant_id", f"named_struct({struct_fields}) AS item")
    )

    def provider(calls: DataFrame) -> DataFrame:
        return (
            calls.selectExpr("*", "explode(names) AS merchant_id")
            .join(answer_lookup, "merchant_id", "left")
            .groupBy(*calls.columns)
            .agg(F.expr("to_json(sort_array(collect_list(item))) AS reply_text"))
            .withColumn("replied", F.lit(True))
        )

    return provider


class ReplayProvider:
    """A provider that returns a request's nth logged reply on its nth call."""

    def __init__(self, replies: DataFrame):
        numbered = with_running_aggregates(
            replies.distinct(),
            ["request_id"],
            ["received_at", "reply_id"],
            {"n_earlier": sum_before("1")},
        )
        self._log = materialize(numbered.selectExpr("*", "n_earlier + 1 AS call_no"))

    def requests(self) -> DataFrame:
        """Return the first attempt of each logged request."""
        return self._log.filter("call_no = 1").selectExpr(
            "request_id", "requested AS names"
        )

    def __call__(self, calls: DataFrame) -> DataFrame:
        logged_replies = self._log.select(
            "request_id", "call_no", "reply_id", "reply_text"
        )
        joined = calls.join(logged_replies, ["request_id", "call_no"], "left")
        return joined.selectExpr("*", "reply_id IS NOT NULL AS replied")
