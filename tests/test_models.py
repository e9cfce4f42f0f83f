"""Test ML models against brute-force references, simple baselines on holdout data, and edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, pairwise

import numpy as np
import pytest

from tallyweave.models import friend_links, host_clusters, source_classifier, topics
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.operators.words import word_count
from tallyweave.plans import learned
from tallyweave.sources.store import Store
from tallyweave.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import (
    EDGE_CASE_FRIENDS,
    make_timestamp,
    read_column,
    create_df,
    create_lines_df,
    read_records,
    write_tables,
)


def exclude_latest_week(rows: list[dict], timestamp_col: str) -> list[dict]:
    last_day = max(row[timestamp_col] for row in rows).date()
    return [row for row in rows if row[timestamp_col].date() <= last_day - timedelta(7)]


def validate_and_group_rankings(rows: list[tuple]) -> dict[object, list[str]]:
    """Return each user's ranked candidates, asserting consecutive ranks from 1 and non-increasing scores."""
    rankings = defaultdict(list)
    for user, rank, candidate, score in sorted(rows):
        assert rank == len(rankings[user]) + 1
        assert math.isfinite(score)
        assert all(
            candidate != prev_candidate and score <= prev_score
            for prev_candidate, prev_score in rankings[user]
        )
        rankings[user].append((candidate, score))
    return {
        user: [candidate for candidate, _ in ranking]
        for user, ranking in rankings.items()
    }


def test_recommendations_beat_popularity_baseline_on_holdout_week(spark, medium_tables):
    events = [
        e
        for e in read_records(medium_tables, "purchase_events")
        if e["customer_id"] and e["item"] and e["bought_at"]
    ]
    train_pairs = {
        (e["customer_id"], e["item"]) for e in exclude_latest_week(events, "bought_at")
    }
    holdout_pairs = {(e["customer_id"], e["item"]) for e in events} - train_pairs
    best_sellers = [
        item
        for _, item in sorted(
            (-n, item) for item, n in Counter(item for _, item in train_pairs).items()
        )
    ]

    recommendations = validate_and_group_rankings(
        collect_rows(learned.learned_item_recommendations(spark, medium_tables))
    )
    recommended_pairs = {
        (customer, item)
        for customer, items in recommendations.items()
        for item in items
    }
    baseline_pairs = {
        (c, item)
        for c in recommendations
        for item in islice((i for i in best_sellers if (c, i) not in train_pairs), 10)
    }
    assert {customer: len(items) for customer, items in recommendations.items()} == {
        customer: 10 for customer, _ in train_pairs
    }
    assert not recommended_pairs & train_pairs
    assert len(recommended_pairs & holdout_pairs) > 1.3 * len(
        baseline_pairs & holdout_pairs
    )


def test_recommends_all_unpurchased_items_in_small_catalog(
    spark, small_tables, tmp_path
):
    train_purchases = [
        (1, "A", 0),
        (1, "A", 1),
        (1, "a b", 1),
        (2, "C", 0),
        (3, "A", 0),
        (3, "C", 0),
        (3, "a b", 0),
    ]
    excluded_purchases = [(None, "X", 0), (1, "", 0), (1, None, 0), (4, "latest", 20)]
    events = [
        {
            "event_id": n,
            "customer_id": customer,
            "item": item,
            "bought_at": make_timestamp(day),
            "received_at": make_timestamp(day),
        }
        for n, (customer, item, day) in enumerate(train_purchases + excluded_purchases)
    ]
    tables = write_tables(small_tables, tmp_path, {"purchase_events": events})
    recommendations_df = learned.learned_item_recommendations(spark, tables).select(
        "customer_id", "item"
    )
    assert_rows(recommendations_df, [(1, "C"), (2, "A"), (2, "a b")])


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_adjacent_items_have_similar_normalized_embeddings(spark, request, tables):
    tables = request.getfixturevalue(tables)
    sequences = [
        brute_force.fields(line) for line in read_column(tables, "purchase_sequences")
    ]
    rows = collect_rows(learned.item_vectors(spark, tables))
    counts = Counter(item for items in sequences for item in items)
    assert {item: n for item, n, _ in rows} == {
        item: n for item, n in counts.items() if n >= 5
    }

    vectors = {item: np.array(vector) for item, _, vector in rows}
    matrix = np.array([*vectors.values()])
    assert matrix.shape[1] == 32
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-5)
    adjacent_pairs = [
        (u, v)
        for items in sequences
        for u, v in pairwise(items)
        if u != v and {u, v} <= vectors.keys()
    ]
    mean_pairwise_similarity = (matrix @ matrix.T)[
        np.triu_indices(len(matrix), 1)
    ].mean()
    assert (
        np.mean([vectors[u] @ vectors[v] for u, v in adjacent_pairs])
        > mean_pairwise_similarity + 0.3
    )


def test_friend_suggestions_match_or_beat_mutual_friends_baseline_on_holdout_week(
    spark, medium_tables
):
    friend_lists = read_records(medium_tables, "friend_lists")
    train_graph = brute_force.build_graph(
        [row["line"] for row in exclude_latest_week(friend_lists, "received_at")]
    )
    full_graph = brute_force.build_graph([row["line"] for row in friend_lists])
    rows = collect_rows(learned.learned_friend_suggestions(spark, medium_tables))
    assert all(0 <= probability <= 1 for *_, probability in rows)
    for person, candidates in validate_and_group_rankings(rows).items():
        assert len(candidates) <= 10
        assert set(candidates) <= train_graph.keys() - train_graph[person] - {person}
    baseline_hits = sum(
        candidate in full_graph[person]
        for person, _, candidate, _ in brute_force.suggestions(train_graph, 10)
    )
    assert (
        sum(candidate in full_graph[person] for person, _, candidate, _ in rows)
        >= baseline_hits
        > 0
    )


def test_friend_suggestions_fall_back_to_mutual_friends_without_history(
    spark, small_tables, tmp_path
):
    friend_lists = [
        {"line_id": n, "received_at": make_timestamp(0), "line": line}
        for n, line in enumerate(EDGE_CASE_FRIENDS)
    ]
    tables = write_tables(
        small_tables,
        tmp_path,
        {
            "friend_lists": [
                *friend_lists,
                {"line_id": -1, "received_at": make_timestamp(9)},
            ]
        },
    )
    expected = [
        row[:3]
        for row in brute_force.suggestions(
            brute_force.build_graph(EDGE_CASE_FRIENDS), 10
        )
    ]
    assert_rows(
        learned.learned_friend_suggestions(spark, tables, f"{tmp_path}/model").drop(
            "probability"
        ),
        expected,
    )
    assert Store(spark, f"{tmp_path}/model").progress["fitted"] is False


def test_one_example_per_class_is_enough_to_fit(spark, tmp_path):
    lines = [
        (0, make_timestamp(0), "a m n"),
        (1, make_timestamp(0), "b m n"),
        (2, make_timestamp(0), "c m n"),
        (3, make_timestamp(9), "a b"),
    ]
    adjacency_df = parse_adjacency(create_df(spark, lines, SCHEMAS["friend_lists"]))
    store = Store(spark, str(tmp_path))
    friend_links.fit(store, adjacency_df, FriendGraph.from_lists(adjacency_df))
    assert store.progress["fitted"]


def test_top_suggestion_can_be_outside_top_40_by_mutual_friend_count(spark, tmp_path):
    lines = [
        "me m1 m2 m3",
        "m1 unlisted",
        "m2 unlisted",
        "m3",
        *(f"other{n} m1 m2 m3" for n in range(40)),
    ]
    adjacency_df = parse_adjacency(create_lines_df(spark, lines))
    store = Store(spark, str(tmp_path))
    coefficients = [
        (friend_links.INTERCEPT, -3.0),
        ("log_mutual", 1.0),
        ("one_unlisted", 2.0),
    ]
    store.publish(
        friend_links.COEFFICIENTS,
        create_df(spark, coefficients, friend_links.COEFFICIENTS.schema),
    )
    suggestions_df = friend_links.suggest_friends(
        store, adjacency_df, FriendGraph.from_lists(adjacency_df)
    )
    assert (
        suggestions_df.filter("person = 'me' and place = 1").first()["candidate"]
        == "unlisted"
    )


def test_host_segments_have_low_within_cluster_variance(spark, odd_tables):
    sizes_by_host = defaultdict(list)
    for host, size in filter(
        None, map(brute_force.response, read_column(odd_tables, "access_log"))
    ):
        sizes_by_host[host].append(size)
    segments_df = learned.host_segments(spark, odd_tables)
    expected = [
        (host, math.log1p(len(s)), math.log1p(max(sum(s) / len(s), 0)))
        for host, s in sizes_by_host.items()
    ]
    assert_rows(segments_df.drop("segment"), expected)

    rows = collect_rows(segments_df)
    points = np.array([row[1:3] for row in rows])
    segments = np.array([row[3] for row in rows])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_segments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_segments == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_hosts_with_identical_features_share_one_segment(spark, tmp_path):
    features_df = create_df(
        spark,
        [("a", 1.0, 2.0), ("b", 1.0, 2.0)],
        "host string, log_lines double, log_bytes double",
    )
    host_clusters.fit(Store(spark, str(tmp_path)), features_df)
    assert_rows(
        host_clusters.assign_segments(Store(spark, str(tmp_path)), features_df).select(
            "segment"
        ),
        [(0,), (0,)],
    )


def test_fewer_hosts_and_files_than_clusters(spark, small_tables, tmp_path):
    log_rows = [{"line_id": 1, "received_at": make_timestamp(0), "line": "host 0"}]
    text_rows = [
        {"line_id": n, "file_id": n, "received_at": make_timestamp(0), "line": line}
        for n, line in enumerate(["a a", "a b"])
    ]
    tables = write_tables(
        small_tables, tmp_path, {"access_log": log_rows, "text_lines": text_rows}
    )
    assert_rows(learned.host_segments(spark, tables), [("host", math.log(2), 0.0, 0)])
    assert_rows(
        learned.file_topics(spark, tables).groupBy("file_id").sum("share"),
        [(0, 1.0), (1, 1.0)],
    )


def test_source_classifier(spark, odd_tables):
    rows = read_records(odd_tables, "text_lines")
    lines = [
        (row["line_id"], row["source"], words)
        for row in rows
        if (words := brute_force.split_words(row["line"]))
    ]
    train_rows = [(source, words) for _, source, words in lines if source is not None]
    expected = [
        (line_id, *brute_force.naive_bayes(train_rows, words))
        for line_id, source, words in lines
        if source is None
    ]
    assert_rows(learned.line_source_classifier(spark, odd_tables), expected)


def test_source_classifier_handles_ties_and_classes_without_matching_words(
    spark, tmp_path
):
    train_rows = [*[("b", "x")] * 9, *[("a", "y")] * 9, ("c", "rare " + "filler " * 50)]
    source_classifier.fit(
        Store(spark, str(tmp_path)),
        create_df(spark, train_rows, "source string, line string"),
    )
    lines = ["x y", "unknown", "rare", "x", "filler filler"]
    predictions_df = source_classifier.predict(
        Store(spark, str(tmp_path)), create_lines_df(spark, lines)
    )
    tokenized = [(source, line.split()) for source, line in train_rows]
    assert_rows(
        predictions_df,
        [
            (n, *brute_force.naive_bayes(tokenized, line.split()))
            for n, line in enumerate(lines)
        ],
    )


@pytest.mark.parametrize(
    "files, subjects, seed",
    [(45, 3, 1), (45, 3, 2), (90, 3, 1), (900, 3, 1), (400, 8, 1)],
)
def test_topic_model_recovers_synthetic_subjects(
    spark, tmp_path, files, subjects, seed
):
    rng = random.Random(6)
    subject_rows = [
        (n, " ".join(f"subject{n % subjects}-{rng.randrange(20)}" for _ in range(60)))
        for n in range(files)
    ]
    noise_rows = [(n, "the " * 20 + f"only{n}") for n in range(files)]
    lines_df = create_df(
        spark,
        [*subject_rows, *noise_rows, (-1, None), (-2, " ")],
        "file_id bigint, line string",
    )
    topics.fit(
        Store(spark, str(tmp_path)),
        word_count(lines_df, ["file_id"]),
        topics=subjects,
        seed=seed,
    )
    store = Store(spark, str(tmp_path))
    distributions_df = topics.get_topic_distributions(
        store, lines_df.select("file_id").distinct()
    )
    distributions = defaultdict(list)
    for file_id, _, weight in sorted(collect_rows(distributions_df)):
        distributions[file_id].append(weight)

    assert all(
        sum(distribution) == pytest.approx(1) for distribution in distributions.values()
    )
    assert distributions[-1] == distributions[-2] == [1 / subjects] * subjects
    subject_by_topic = {int(np.argmax(distributions[n])): n for n in range(subjects)}
    assert all(
        subject_by_topic[int(np.argmax(distributions[n]))] == n % subjects
        for n in range(files)
    )
    assert store.read(topics.WORD_TOPICS).count() == 20 * subjects + 1 + files
    topic_words = collect_rows(store.read(topics.TOPIC_WORDS).select("topic", "word"))
    assert all(
        word.startswith(f"subject{subject_by_topic[topic]}")
        for topic, word in topic_words
    )


def test_topic_model_separates_sources_without_labels(spark, medium_tables):
    source_by_file = {
        row["file_id"]: row["source"]
        for row in read_records(medium_tables, "text_lines")
    }
    sorted_rows = sorted(
        collect_rows(learned.file_topics(spark, medium_tables)), key=lambda row: row[2]
    )
    sources_per_topic = defaultdict(Counter)
    for file_id, topic in {file_id: topic for file_id, topic, _ in sorted_rows}.items():
        sources_per_topic[topic][source_by_file[file_id]] += 1
    majority_vote_hits = sum(
        max(counts.values()) for counts in sources_per_topic.values()
    )
    assert majority_vote_hits > 1.5 * max(Counter(source_by_file.values()).values())
