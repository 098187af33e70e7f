"""Test connected components and nearest-source search on worst cases for naive algorithms."""

import random

import pyarrow as pa

from hearthbook.operators import graph
from tests.support import collect_sorted_rows


def count_steps(monkeypatch):
    steps = []
    for name in ("materialize", "materialize_and_measure"):
        original = getattr(graph, name)
        monkeypatch.setattr(
            graph,
            name,
            lambda *args, original=original: steps.append(1) or original(*args),
        )
    return steps


def test_connected_components_converges_quickly_on_chain_and_star(spark, monkeypatch):
    chain = [(node, node + 1) for node in range(999)]
    star = [(5000, node) for node in range(2000, 5000)]
    a, b = zip(*chain, *star, (9000, 9000))
    steps = count_steps(monkeypatch)
    result_df = graph.connected_components(
        spark.createDataFrame(pa.table({"a": a, "b": b}))
    )
    assert collect_sorted_rows(result_df.groupBy("component", "size").count()) == [
        (0, 1000, 1000),
        (2000, 3001, 3001),
        (9000, 1, 1),
    ]
    assert len(steps) < 20


def test_nearest_sources_converges_quickly_on_chain(spark, monkeypatch):
    last_index = 200
    names = [f"{i:03}" for i in range(last_index + 1)]
    memberships = [(name, link) for i, name in enumerate(names) for link in (i, i + 1)]
    node, link = zip(*memberships, ("apart 1", -1), ("apart 2", -1))
    steps = count_steps(monkeypatch)
    result_df = graph.find_nearest_sources(
        spark.createDataFrame(pa.table({"node": node, "link": link})),
        spark.createDataFrame(pa.table({"node": [names[0], names[last_index]]})),
    )
    assert collect_sorted_rows(result_df) == [
        (
            (name, names[0], i)
            if 2 * i <= last_index
            else (name, names[last_index], last_index - i)
        )
        for i, name in enumerate(names)
    ]
    assert len(steps) < 30


def test_nearest_sources_matches_brute_force_on_chains_cycles_and_cliques(spark):
    rng = random.Random(2)
    groups = [[node, node + 1] for node in range(300) if rng.random() < 0.97]
    groups += [rng.sample(range(300), rng.choice([2, 2, 3, 5])) for _ in range(12)]
    groups += [[400 + i, 400 + (i + 1) % 5] for i in range(5)] + groups[:20]
    groups += [[500 + i, 500 + (i + 1) % 9] for i in range(9)]
    sources = [*rng.sample(range(300), 5), 503]

    best, previous = {source: (0, source) for source in sources}, None
    while best != previous:
        previous = dict(best)
        for group in groups:
            for hops, source in [previous[node] for node in group if node in previous]:
                best |= {
                    node: min(best.get(node, (999,)), (hops + 1, source))
                    for node in group
                }

    node, link = zip(
        *((node, link) for link, group in enumerate(groups) for node in group)
    )
    result_df = graph.find_nearest_sources(
        spark.createDataFrame(pa.table({"node": node, "link": link})),
        spark.createDataFrame(pa.table({"node": sources})),
    )
    assert collect_sorted_rows(result_df, "node", "hops", "source") == sorted(
        (n, *nearest) for n, nearest in best.items()
    )
