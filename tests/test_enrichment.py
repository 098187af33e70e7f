"""Test merchant enrichment with mock providers and replies, many deliberately malformed."""

import json

import pytest

from hearthbook.functions.replies import REPLY_KEYS
from hearthbook.jobs.merchants import apply_replies, enrich_merchants
from hearthbook.jobs.repairs import merge_merchant_spellings
from hearthbook.operators import enrichment, providers
from hearthbook.plans.merchants import queries
from hearthbook.sources.tables import MERCHANT_RENAMES, MERCHANTS, PROVIDER_REPLIES
from tests.support import SQL, create_dataframe, collect_sorted_rows, run_sql


def store_merchants(warehouse, *rows):
    with warehouse.batch() as batch:
        batch.append(MERCHANTS, create_dataframe(warehouse.spark, MERCHANTS, rows))


def make_flaky_provider():
    """Create a mock provider whose failure modes are triggered by merchant names in the prompt."""
    keys = list(REPLY_KEYS)

    def generate_reply(prompt):
        instructions, names_text = prompt.split("Names:\n")
        assert all(key in instructions for key in keys)
        names = names_text.split("\n")
        if "raises" in names:
            raise TimeoutError
        if "garbles" in names:
            return "[{]"
        reply_names = [name for name in names if name != "omitted"] + ["unasked"]
        reply = json.dumps(
            [{"merchant": name, "city": f" {name} town "} for name in reply_names]
        )
        return reply[:-1] if "too long" in names else reply

    return providers.from_function(generate_reply, concurrency=2)


def test_retry_policy(spark):
    batches = [
        ["a"],
        ["a", "b", "too long"],
        ["too long", "b"],
        ["raises"],
        ["garbles"],
        [],
    ]
    requests_df = spark.createDataFrame(
        enumerate(batches), "request_id long, names array<string>"
    )
    outcomes_df = enrichment.fetch_with_retries(
        requests_df, make_flaky_provider()
    ).outcomes
    assert collect_sorted_rows(
        outcomes_df, "request_id", "status", "n_calls", "attempts_used", "names"
    ) == [
        (0, "answered", 1, 0, ["a"]),
        (1, "answered", 2, 0, ["a", "b"]),
        (2, "emptied", 2, 0, []),
        (3, "failed", 3, 3, ["raises"]),
        (4, "failed", 3, 3, ["garbles"]),
        (5, "emptied", 0, 0, []),
    ]


def test_parser_skips_malformed_replies(spark):
    malformed_replies = [
        '[{"city": {"a": 1, "a": 2}}]',
        '[{"city": 1e99999999999}]',
        '[{"city": "raw\ttab"}]',
        '[{"city": "\\q"}]',
        "[" * 5000 + "]" * 5000,
        '[{}], "items": [{}]',
        "[{}]}[]",
        "[{}]] [[]",
        '[""]',
        "[\x00]",
    ]
    valid_reply = '[{"city": "%s", "corrupt": 1, "x": {"a": 1, "a": 2}}]' % (
        "x" * 100_000
    )
    texts = [valid_reply, *malformed_replies]
    rows = [
        {"reply_id": reply_id, "reply_text": text}
        for reply_id, text in enumerate(texts)
    ]
    answers_df = enrichment.parse_answers(
        create_dataframe(spark, PROVIDER_REPLIES, rows)
    )
    assert collect_sorted_rows(answers_df, "reply_id", "merchant_id", "city") == [
        (0, "", "x" * 100_000)
    ]


def test_updates_only_requested_pending_merchants(warehouse):
    store_merchants(
        warehouse,
        {"merchant_id": "a", "url": "old", "category": "Manual"},
        {"merchant_id": "known", "region": ""},
        {"merchant_id": "omitted"},
        {"merchant_id": "unasked"},
    )
    enrich_merchants(warehouse, make_flaky_provider(), budget=2)
    assert collect_sorted_rows(
        warehouse.read(MERCHANTS), "merchant_id", "city", "url", "category"
    ) == [
        ("a", "a town", "", "Manual"),
        ("known", None, None, None),
        ("omitted", None, None, None),
        ("unasked", None, None, None),
    ]
    enriched_df = enrich_merchants(warehouse, make_flaky_provider(), budget=1)
    assert collect_sorted_rows(enriched_df, "merchant_id") == [("unasked",)]
    assert enrich_merchants(warehouse, make_flaky_provider()).isEmpty()
    logged_replies = collect_sorted_rows(
        warehouse.read(PROVIDER_REPLIES), "reply_id", "request_id", "requested"
    )
    assert logged_replies == [
        (1, 1, ["a", "omitted"]),
        (2, 2, ["unasked"]),
        (3, 3, ["omitted"]),
    ]


def test_replies_persist_despite_concurrent_writes_and_failed_merge(
    warehouse, monkeypatch
):
    def fetch_with_concurrent_write(calls):
        store_merchants(
            warehouse, {"merchant_id": "added during the calls", "city": ""}
        )
        return make_flaky_provider()(calls)

    def raise_disk_full(*_):
        raise OSError("disk full")

    store_merchants(warehouse, {"merchant_id": "a"})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(enrichment, "updated_merchants", raise_disk_full)
        enrich_merchants(warehouse, fetch_with_concurrent_write)
    assert collect_sorted_rows(warehouse.read(PROVIDER_REPLIES), "requested") == [
        (["a"],)
    ]

    original_update = enrichment.updated_merchants
    ids_to_insert = ["added during the merge"]

    def update_with_concurrent_write(*args):
        if ids_to_insert:
            store_merchants(warehouse, {"merchant_id": ids_to_insert.pop(), "city": ""})
        return original_update(*args)

    monkeypatch.setattr(enrichment, "updated_merchants", update_with_concurrent_write)
    enrich_merchants(warehouse, make_flaky_provider())
    assert collect_sorted_rows(warehouse.read(MERCHANTS), "city") == [
        ("",),
        ("",),
        ("a town",),
    ]
    assert warehouse.read(PROVIDER_REPLIES).count() == 1


def test_ignores_stale_and_duplicate_replies(spark, warehouse):
    def make_reply(reply_id, received_at):
        text = json.dumps([{"merchant": "a", "city": received_at}])
        row = {"reply_id": reply_id, "received_at": received_at, "reply_text": text}
        return create_dataframe(spark, PROVIDER_REPLIES, [row])

    store_merchants(warehouse, {"merchant_id": "a"})
    newer_df = make_reply(1, "2025-02-01")
    older_df = make_reply(2, "2025-01-01")
    assert apply_replies(warehouse, newer_df).count() == 1
    assert apply_replies(warehouse, older_df.union(newer_df)).isEmpty()
    assert collect_sorted_rows(warehouse.read(MERCHANTS), "city") == [("2025-02-01",)]


def test_merge_merchant_spellings_is_idempotent(warehouse):
    canonical = {"merchant_id": "A B", "url": ""}
    variant = {"merchant_id": "A  B", "url": "u"}
    store_merchants(warehouse, canonical, variant)
    for _ in range(2):
        merge_merchant_spellings(warehouse)
        assert collect_sorted_rows(warehouse.read(MERCHANTS), "merchant_id", "url") == [
            ("A B", "u")
        ]
        assert collect_sorted_rows(warehouse.read(MERCHANT_RENAMES)) == [
            ("A  B", "A B"),
            ("A B", "A B"),
        ]


def test_each_pending_merchant_is_batched_exactly_once(spark, awkward_dir):
    pending = [
        name
        for (name,) in collect_sorted_rows(
            run_sql(awkward_dir, SQL["pending_merchants"])
        )
    ]
    batches = [pending[start : start + 4] for start in range(0, len(pending), 4)]
    assert collect_sorted_rows(
        queries.enrichment_requests(spark, awkward_dir, batch_size=4)
    ) == [
        (name, request_id, name_no, "\n".join(batch))
        for request_id, batch in enumerate(batches, 1)
        for name_no, name in enumerate(batch, 1)
    ]
    next_batch_df = queries.enrichment_next_batch(spark, awkward_dir)
    assert collect_sorted_rows(next_batch_df) == [
        (name, len(pending)) for name in pending[:3]
    ]
