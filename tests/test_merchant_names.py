"""Tests for merchant name similarity, checked against a brute-force baseline, and brand parsing."""

import random
from itertools import combinations, product
from string import ascii_lowercase

from hearthbook.operators import similar_names as similarity
from hearthbook.operators.brands import parse_brand_names
from hearthbook.operators.similar_names import find_similar_names
from hearthbook.plans.merchants import queries
from hearthbook.sources.tables import AGGREGATOR_ROWS, MERCHANTS
from hearthbook.sources.warehouse import Warehouse
from tests.support import (
    create_dataframe,
    collect_sorted_rows,
    run_sql,
    stored,
    collect_rows,
    write_tables,
)


def assert_finds_similar_pairs(actual, names):
    normalized = {name: " ".join(name.split()).lower() for name in sorted(names)}
    trigrams = {
        name: set(zip(text, text[1:], text[2:])) for name, text in normalized.items()
    }
    pairs = combinations(
        ((name, grams) for name, grams in trigrams.items() if grams), 2
    )
    scored_pairs = ((a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in pairs)
    expected = {pair for pair in scored_pairs if pair[2] >= 0.7}
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= 0.05 * len(expected) and all(
        pair[2] < 1 for pair in false_negatives
    )


def test_finds_similar_names_in_sample_data(spark, sample_dir):
    merchants_sql = (
        "SELECT merchant_id FROM merchants WHERE tx_category IS DISTINCT FROM 'AMAZON'"
    )
    names = [name for (name,) in collect_rows(run_sql(sample_dir, merchants_sql))]
    assert_finds_similar_pairs(
        collect_rows(queries.similar_merchant_names(spark, sample_dir)), names
    )


def test_splitting_oversized_buckets_preserves_all_pairs(spark):
    rng = random.Random(2)
    brands = ("".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(150))
    names = {f"{brand} pizza downtown" for brand in brands}
    names |= {
        "",
        "ab",
        "AB",
        "abab",
        "BABA",
        " a\n b",
        "A B",
        "\U0001f600ab",
        "\U0001f600AB",
    }
    merchants = create_dataframe(
        spark, MERCHANTS, [{"merchant_id": name} for name in names]
    )
    split, unsplit = (
        collect_sorted_rows(find_similar_names(merchants, full_bucket=size))
        for size in (1, 1000)
    )
    assert split == unsplit
    assert_finds_similar_pairs(split, names)


def test_split_bucket_does_not_pair_names_sharing_only_a_prefix(spark, monkeypatch):
    rng = random.Random(4)
    names = {
        f"big marketplace no {''.join(rng.choices(ascii_lowercase, k=6))}"
        for _ in range(800)
    }
    candidate_dfs = []
    original_candidates = similarity._candidates

    def spy_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(similarity, "_candidates", spy_candidates)
    merchants = create_dataframe(
        spark, MERCHANTS, [{"merchant_id": name} for name in names]
    )
    assert collect_rows(find_similar_names(merchants, full_bucket=1))
    suffix_trigrams = [set(zip(name[-7:], name[-6:], name[-5:])) for name in names]
    assert candidate_dfs[0].count() <= sum(
        bool(a & b) for a, b in combinations(suffix_trigrams, 2)
    )


def test_common_words_do_not_inflate_candidate_pairs(spark, monkeypatch):
    # Synthetic data: each word appears in 10% of the names, so no trigram is rare.
    rng = random.Random(6)
    words = [
        ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(10)]
        for _ in range(3)
    ]
    names = [" ".join(parts) for parts in product(*words)]
    names += [name[:-1] for name in names[::7]]
    candidate_dfs = []
    original_candidates = similarity._candidates

    def spy_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(similarity, "_candidates", spy_candidates)
    merchants = create_dataframe(
        spark, MERCHANTS, [{"merchant_id": name} for name in names]
    )
    actual = collect_rows(find_similar_names(merchants))
    assert_finds_similar_pairs(actual, names)
    assert candidate_dfs[0].count() <= 2 * len(actual)


def test_finds_short_and_long_names_at_similarity_threshold(spark):
    # Synthetic data: each random string is paired with a prefix containing 70% of its trigrams.
    rng = random.Random(8)
    names = []
    for scale in [1, 2, 3, 5, 40] * 40:
        text = "".join(rng.choices(ascii_lowercase, k=10 * scale + 2))
        names += [text, text[: 7 * scale + 2]]
    merchants = create_dataframe(
        spark, MERCHANTS, [{"merchant_id": name} for name in names]
    )
    assert_finds_similar_pairs(collect_rows(find_similar_names(merchants)), names)


def test_parses_merchant_names_into_components(spark, tmp_path):
    expected = {
        "MCBURGER #012  NEW HAVEN CT": (
            "McBurger",
            "12",
            "New Haven",
            "CT",
            None,
            False,
        ),
        "Mcburger 00450 Haven": ("McBurger", "450", "Haven", "KS", None, False),
        "ZQ *BLUE CAFÉ NEW HAVEN CT": (
            "Blue Café",
            None,
            "New Haven",
            "CT",
            "ZQ",
            False,
        ),
        "GRAND HARDWARE CO NEW ": (
            "Grand Hardware Co",
            None,
            "New Haven",
            "CT",
            None,
            False,
        ),
        "PYX*BOOKS ONLINE": ("Books", None, None, None, "PYX", True),
        "GOOD AS NEW": ("Good As New", None, None, None, None, False),
        "PARKING LOT 5": ("Parking Lot 5", None, None, None, None, False),
        "USB Cable, Model 00-2150": (
            "USB Cable, Model 00-2150",
            None,
            None,
            None,
            None,
            False,
        ),
        "HAVEN": ("Haven", None, None, None, None, False),
        "": ("", None, None, None, None, False),
    }
    merchants = [{"merchant_id": name} for name in expected]
    merchants[0] |= {"city": "New Haven", "region": "CT"}
    merchants[1] |= {"city": "Haven", "region": "KS"}
    aggregator_rows = stored(
        "mint", *({"description": name} for name in ["McBurger"] * 2 + ["Mcburger"])
    )
    data_dir = write_tables(
        tmp_path, {MERCHANTS: merchants, AGGREGATOR_ROWS: aggregator_rows}
    )
    actual = collect_rows(queries.merchant_brand_names(spark, data_dir))
    assert {row[0]: row[1:] for row in actual} == expected


def test_parsed_brands_match_held_out_aggregator_names(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    aggregator_rows = warehouse.read(AGGREGATOR_ROWS)
    brands = parse_brand_names(warehouse.read(MERCHANTS), aggregator_rows.limit(0))
    is_shortened = (
        "description != '' AND upper(description) != upper(original_description)"
    )
    ground_truth = (
        aggregator_rows.filter(is_shortened)
        .selectExpr("original_description", "description")
        .distinct()
    )
    joined = brands.join(ground_truth.toDF("merchant_id", "description"), "merchant_id")
    assert joined.selectExpr("avg(int(brand = description))").first()[0] >= 0.85
