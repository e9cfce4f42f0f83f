"""Test graph jobs against brute force on a graph with hubs, clusters, a chain, small components and isolated nodes."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tallyweave.operators.followers import parse_sequences
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph import (
    adjacency,
    components,
    propagation,
    ranking,
    suggestions,
    triangles,
)
from tallyweave.operators.graph.friendships import (
    FriendGraph,
    build_symmetric_friend_lists,
)
from tallyweave.plans import affinities
from tallyweave.sources import scratch
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import (
    EDGE_CASE_FRIENDS,
    EDGE_CASE_SEQUENCES,
    read_column,
    create_lines_df,
)

RANDOM = random.Random(5)
PEOPLE = [str(number) for number in range(90)]
LINES = [
    *EDGE_CASE_FRIENDS,
    *(
        " ".join([person, *RANDOM.sample(PEOPLE[n // 15 * 15 :][:15], n % 6)])
        for n, person in enumerate(PEOPLE)
    ),
    *(
        " ".join([f"hub{n}", "hub0", *RANDOM.sample(PEOPLE, 60 - 12 * n)])
        for n in range(4)
    ),
    *(f"chain{n} chain{n + 1}" for n in range(9)),
    "chain9 44",
    "star x y z",
    "k1 k2 k3 k4",
    "k2 k3 k4",
    "k3 k4",
]
FRIEND_GRAPH = brute_force.build_graph(LINES)


@pytest.fixture(scope="module")
def graph(spark):
    return FriendGraph.from_lists(parse_adjacency(create_lines_df(spark, LINES)))


@pytest.fixture(autouse=True)
def hubs_need_several_lanes(monkeypatch):
    monkeypatch.setattr(adjacency, "ARCS_PER_LANE", 8)


def test_friend_list_symmetrization_is_correct_and_idempotent(graph):
    symmetric_df = build_symmetric_friend_lists(graph, chunk_size=10)
    assert_rows(
        symmetric_df,
        [
            (p, len(friends), " ".join([p, *sorted(friends)]))
            for p, friends in FRIEND_GRAPH.items()
        ],
    )
    rebuilt_df = build_symmetric_friend_lists(
        FriendGraph.from_lists(parse_adjacency(symmetric_df.select("line")))
    )
    assert_rows(rebuilt_df, collect_rows(symmetric_df))


def test_connected_components(graph):
    reachable = {
        person: brute_force.shortest_distances(FRIEND_GRAPH, person)
        for person in FRIEND_GRAPH
    }
    expected = [
        (person, min(component), len(component))
        for person, component in reachable.items()
    ]
    assert_rows(components.connected_components(graph), expected)


def test_degrees_of_separation(graph):
    hops = brute_force.shortest_distances(FRIEND_GRAPH, "hub0")
    parents = {
        p: min((f for f in FRIEND_GRAPH[p] if hops[f] < hops[p]), default=None)
        for p in hops
    }
    assert_rows(
        propagation.degrees_of_separation(graph),
        [(p, hops.get(p), parents.get(p)) for p in FRIEND_GRAPH],
    )


def test_core_numbers(graph):
    expected = [
        (person, len(FRIEND_GRAPH[person]), core)
        for person, core in brute_force.core_numbers(FRIEND_GRAPH).items()
    ]
    assert_rows(propagation.core_numbers(graph), expected)


def test_label_propagation(graph):
    labels = brute_force.propagate_labels(FRIEND_GRAPH, 10)
    sizes = Counter(labels.values())
    assert_rows(
        propagation.run_label_propagation(graph),
        [(p, label, sizes[label]) for p, label in labels.items()],
    )


@pytest.mark.parametrize("min_mutual", [2, 40])
def test_truss(graph, min_mutual):
    assert_rows(
        triangles.compute_truss(graph, min_mutual),
        brute_force.k_truss(FRIEND_GRAPH, min_mutual),
    )


@pytest.mark.parametrize("max_ordinary", [1, 7, 20, 256])
def test_suggestions_are_exact_for_any_hub_threshold(graph, max_ordinary):
    assert_rows(
        suggestions.suggest_friends(graph, 4, max_ordinary),
        brute_force.suggestions(FRIEND_GRAPH, 4),
    )


@pytest.mark.parametrize("max_ordinary", [7, 256])
def test_scored_suggestions_are_exact_for_any_hub_threshold(graph, max_ordinary):
    scoring = suggestions.CandidateScoring(
        expr("2 * n_mutual - abs(person_traits - candidate_traits)"), graph.people
    )
    scored = defaultdict(list)
    for person, _, candidate, n in brute_force.suggestions(
        FRIEND_GRAPH, len(FRIEND_GRAPH)
    ):
        scored[person].append(
            (
                abs(len(FRIEND_GRAPH[person]) - len(FRIEND_GRAPH[candidate])) - 2 * n,
                candidate,
            )
        )
    expected = [
        (p, rank, row[1])
        for p, rows in scored.items()
        for rank, row in enumerate(sorted(rows)[:4], 1)
    ]
    assert_rows(
        suggestions.get_top_candidates(graph, scoring, 4, max_ordinary).drop(
            "n_mutual", "score"
        ),
        expected,
    )


def test_personal_circles_match_ego_network_components(graph):
    expected = []
    for person, friends in FRIEND_GRAPH.items():
        ego_network = {friend: FRIEND_GRAPH[friend] & friends for friend in friends}
        circles = {
            friend: brute_force.shortest_distances(ego_network, friend)
            for friend in friends
        }
        expected += [
            (person, friend, min(circle), len(circle))
            for friend, circle in circles.items()
        ]
    assert_rows(components.personal_circles(graph), expected)


@pytest.mark.parametrize(
    "job", [propagation.core_numbers, propagation.degrees_of_separation]
)
def test_iterations_along_chain_do_not_rematerialize_graph(spark, monkeypatch, job):
    ring = [f"p{n} hub p{(n + 1) % 2_000}" for n in range(2_000)]
    chain = ["hub c0", *(f"c{n} c{n + 1}" for n in range(12))]
    graph_with_chain = FriendGraph.from_lists(
        parse_adjacency(create_lines_df(spark, ring + chain))
    )
    row_counts = []
    original_materialize = scratch.materialize

    def materialize_spy(df, path=None):
        materialized_df = original_materialize(df, path)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    assert job(graph_with_chain).count() == 2_014
    assert len(row_counts) > 12 and max(row_counts[-12:]) <= len(chain) + 1


@pytest.mark.parametrize(
    "tables, least_quality", [("odd_tables", 0.3), ("medium_tables", 0.45)]
)
def test_item_communities_have_high_modularity_and_negligible_merge_gain(
    spark, request, tables, least_quality
):
    tables = request.getfixturevalue(tables)
    counts = brute_force.pair_counts(
        map(brute_force.fields, read_column(tables, "purchase_sequences"))
    )
    rows = collect_rows(affinities.item_families(spark, tables))
    labels = {item: label for item, _, label, _ in rows}
    total_degree = 2 * counts.total()
    degrees = Counter()
    degree_fractions = Counter()
    edge_fractions = Counter()
    members = defaultdict(list)
    for (u, v), n in counts.items():
        for src, dst in ((u, v), (v, u)):
            degrees[src] += n
            degree_fractions[labels[src]] += n / total_degree
            edge_fractions[labels[src], labels[dst]] += n / total_degree
    for item, label in labels.items():
        members[label].append(item)

    assert sorted(rows) == sorted(
        (i, n, min(members[labels[i]]), len(members[labels[i]]))
        for i, n in degrees.items()
    )
    assert (
        sum(
            edge_fractions[label, label] - frac**2
            for label, frac in degree_fractions.items()
        )
        >= least_quality
    )
    assert all(
        2 * (frac - degree_fractions[a] * degree_fractions[b]) <= 0.001
        for (a, b), frac in edge_fractions.items()
        if a != b
    )


def test_friend_pagerank(graph):
    exact = brute_force.pagerank(
        {person: dict.fromkeys(friends, 1) for person, friends in FRIEND_GRAPH.items()}
    )
    assert_rows(ranking.compute_friend_pagerank(graph), exact.items(), tolerance=1e-3)


def test_item_pagerank_with_dangling_nodes_and_closed_cycles(spark):
    # The three-node cycle causes iteration with momentum to diverge.
    lines = [*EDGE_CASE_SEQUENCES, "c1 c2", "c2 c3", "c3 c1", "A c1", "d1 d2 d1"]
    sequences = [brute_force.fields(line) for line in lines]
    followers = brute_force.stripes(sequences)
    exact = brute_force.pagerank(
        {item: followers.get(item, {}) for items in sequences for item in items}
    )
    assert_rows(
        ranking.compute_item_pagerank(parse_sequences(create_lines_df(spark, lines))),
        exact.items(),
        tolerance=1e-3,
    )
