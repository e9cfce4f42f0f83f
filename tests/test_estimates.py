"""Test that approximate results stay within their stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tallyweave.operators import sketches
from tallyweave.operators.graph.estimates import estimate_triangles
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.operators.similar_items import find_similar_items
from tallyweave.plans import estimates
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import (
    EDGE_CASE_TEXT,
    read_column,
    create_df,
    create_lines_df,
    read_records,
)


def test_vocabulary_size(spark, odd_tables):
    words_by_group = defaultdict(list)
    for row in read_records(odd_tables, "text_lines"):
        for word in brute_force.split_words(row["line"]):
            words_by_group["source", row["source"]].append(word)
            words_by_group["all", None].append(word)
    expected = {
        group: (len(words), pytest.approx(len(set(words)), rel=0.05, abs=2))
        for group, words in words_by_group.items()
    }
    rows = collect_rows(estimates.approx_vocabulary_size(spark, odd_tables))
    assert {
        (grain, source): (n, approx) for grain, source, n, approx in rows
    } == expected


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    rng = random.Random(2)
    lines = EDGE_CASE_TEXT + [
        " ".join(f"wö{int(rng.paretovariate(0.15))}" for _ in range(20))
        for _ in range(2_000)
    ]
    counts = Counter(word for line in lines for word in brute_force.split_words(line))
    rows = collect_rows(
        sketches.estimate_frequent_words(
            create_lines_df(spark, lines).repartition(5), one_in=300
        )
    )
    assert len(counts) > 3 * sketches.TRACKING_FACTOR * 300
    assert {word for word, *_ in rows} >= {
        word for word, n in counts.items() if n * 300 >= counts.total()
    }
    for word, approx_n, total_words in rows:
        assert total_words == counts.total()
        assert counts[word] <= approx_n <= counts[word] + 0.3 * total_words / 300


def test_daily_hosts(spark, odd_tables):
    hosts = defaultdict(set)
    for row in read_records(odd_tables, "access_log"):
        if response := brute_force.response(row["line"]):
            hosts[row["site"], row["received_at"].date()].add(response[0])
    rows = collect_rows(estimates.approx_daily_hosts(spark, odd_tables))
    assert {(site, day) for site, day, *_ in rows} == set(hosts)
    for site, day, daily, weekly in rows:
        weekly_hosts = set().union(
            *(hosts.get((site, day - timedelta(days_ago)), ()) for days_ago in range(7))
        )
        assert (daily, weekly) == pytest.approx(
            (len(hosts[site, day]), len(weekly_hosts)), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_size_quantiles(spark, request, tables):
    tables = request.getfixturevalue(tables)
    sizes = defaultdict(list)
    for host, size in sorted(
        filter(None, map(brute_force.response, read_column(tables, "access_log")))
    ):
        sizes[host].append(size)
    rows = collect_rows(estimates.approx_host_size_quantiles(spark, tables))
    assert {host: n for host, n, *_ in rows} == {
        host: len(values) for host, values in sizes.items()
    }
    for host, n, *quantiles in rows:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sizes[host], value) + 1
            max_rank = bisect_right(sizes[host], value)
            tolerance = 0.01 * n + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= q * n <= max_rank + tolerance


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_relative_frequencies_of_frequent_followers(spark, request, tables):
    tables = request.getfixturevalue(tables)
    stripes = brute_force.stripes(
        map(brute_force.fields, read_column(tables, "purchase_sequences"))
    )
    totals = {u: sum(stripe.values()) for u, stripe in stripes.items()}
    rows = collect_rows(estimates.approx_relative_freq(spark, tables))
    frequent_pairs = {
        (u, v)
        for u, stripe in stripes.items()
        for v, n in stripe.items()
        if 20 * n >= totals[u]
    }
    assert {(u, v) for u, v, *_ in rows} >= frequent_pairs
    for u, v, relative_freq, total in rows:
        assert total == totals[u]
        assert relative_freq == pytest.approx(stripes[u][v] / total, abs=0.015)


def test_triangle_count_is_exact_on_small_graph(spark, odd_tables):
    graph = brute_force.build_graph(read_column(odd_tables, "friend_lists"))
    triangles = sum(len(graph[a] & graph[b]) for a in graph for b in graph[a]) // 6
    wedges = sum(len(friends) * (len(friends) - 1) // 2 for friends in graph.values())
    expected = (
        sum(map(len, graph.values())) // 2,
        wedges,
        triangles,
        3 * triangles / wedges,
    )
    assert_rows(estimates.approx_triangle_count(spark, odd_tables), [expected])


@pytest.mark.parametrize(
    "people, pairs", [(200, 20_000), (3_000, 60_000)], ids=["dense", "sparse"]
)
def test_sampled_triangle_count_is_within_tolerance(spark, people, pairs):
    rng = random.Random(4)
    edges = [
        (str(rng.randrange(people)), str(rng.randrange(people))) for _ in range(pairs)
    ]
    graph = brute_force.build_graph([" ".join(edge) for edge in edges])
    triangles = sum(len(graph[a] & graph[b]) for a in graph for b in graph[a]) // 6
    estimate = estimate_triangles(
        FriendGraph.from_pairs(create_df(spark, edges, "a string, b string")),
        to_find=2_500,
    )
    assert estimate.first()["approx_triangles"] == pytest.approx(triangles, rel=0.05)


def test_two_hop_reach(spark, odd_tables):
    graph = brute_force.build_graph(read_column(odd_tables, "friend_lists"))
    reach = {
        person: friends.union(*map(graph.get, friends)) - {person}
        for person, friends in graph.items()
    }
    expected = {
        person: (len(graph[person]), pytest.approx(len(reach[person]), rel=0.1))
        for person in graph
    }
    rows = collect_rows(estimates.approx_two_step_reach(spark, odd_tables))
    assert {
        person: (n_friends, approx) for person, n_friends, approx in rows
    } == expected


def test_similar_items(spark, medium_tables):
    stripes = brute_force.stripes(
        map(brute_force.fields, read_column(medium_tables, "purchase_sequences"))
    )
    expected = brute_force.similar_items(
        {u: row for u, row in stripes.items() if sum(row.values()) >= 50}, 0.8
    )
    actual = {
        (a, b): cosine
        for a, b, cosine in collect_rows(
            estimates.approx_similar_items(spark, medium_tables)
        )
    }
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.98 * len(expected) > 0


def test_similar_items_on_edge_case_rows(spark, odd_tables):
    stripes = brute_force.stripes(
        map(brute_force.fields, read_column(odd_tables, "purchase_sequences"))
    )
    assert_recall(spark, stripes, 0.98)


def test_similar_items_when_popular_item_skews_buckets(spark):
    rng = random.Random(8)
    stripes = {
        f"item{n}": {
            "best": rng.randint(1, 30),
            **{f"{n % 60}-{m}": rng.randint(2, 6) for m in range(5)},
        }
        for n in range(1_100)
    }
    assert (
        sum(row["best"] > 0.8 * math.hypot(*row.values()) for row in stripes.values())
        > 512
    )
    assert_recall(spark, stripes, 0.95)


def assert_recall(spark, stripes: dict[str, dict[str, int]], min_recall: float) -> None:
    entries = [(u, *entry) for u, row in stripes.items() for entry in row.items()]
    expected = brute_force.similar_items(stripes, 0.8)
    actual = collect_rows(
        find_similar_items(
            create_df(spark, entries, "u string, v string, n bigint"), min_total=1
        )
    )
    assert all(math.isclose(cosine, expected[a, b]) for a, b, cosine in actual)
    assert (
        len(actual)
        == len({row[:2] for row in actual})
        >= min_recall * len(expected)
        > 0
    )
