"""Brute-force Python reference implementations of the operators, following their definitions without optimization."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations, takewhile

import numpy as np

Graph = dict[str, set[str]]


def fields(line: str | None) -> list[str]:
    return re.findall("[^ ]+", line or "")


def split_words(line: str | None) -> list[str]:
    return re.findall("[^ \t\n\r\f]+", line or "")


def response(line: str | None) -> tuple[str, int] | None:
    parts = fields(line)
    if (
        parts
        and re.fullmatch("[+-]?[0-9]+", parts[-1])
        and -(2**31) <= int(parts[-1]) < 2**31
    ):
        return parts[0], int(parts[-1])
    return None


def forward_window(items: Sequence[str], pos: int) -> list[str]:
    return list(takewhile(lambda item: item != items[pos], items[pos + 1 :]))


def pair_counts(sequences: Iterable[Sequence[str]]) -> Counter:
    return Counter(
        (u, v)
        for items in sequences
        for pos, u in enumerate(items)
        for v in forward_window(items, pos)
    )


def stripes(sequences: Iterable[Sequence[str]]) -> dict[str, dict[str, int]]:
    by_item = defaultdict(dict)
    for (u, v), n in pair_counts(sequences).items():
        by_item[u][v] = n
    return dict(by_item)


def similar_items(
    vectors: Mapping[str, Mapping[str, int]], min_cosine: float
) -> dict[tuple[str, str], float]:
    norms = {item: math.hypot(*vector.values()) for item, vector in vectors.items()}
    cosines = {
        (a, b): sum(
            vectors[a][v] * vectors[b][v] for v in vectors[a].keys() & vectors[b]
        )
        / norms[a]
        / norms[b]
        for a, b in combinations(sorted(vectors), 2)
    }
    return {
        pair: cosine for pair, cosine in cosines.items() if cosine >= min_cosine - 1e-12
    }


def mutual_friends(lines: Iterable[str | None]) -> list[tuple]:
    lists_by_pair = defaultdict(list)
    for person, *friends in filter(None, map(fields, lines)):
        for friend in set(friends):
            lists_by_pair[min(person, friend), max(person, friend)].append(set(friends))
    return [
        (a, b, len(lists), sorted(set.intersection(*lists)))
        for (a, b), lists in lists_by_pair.items()
    ]


def build_graph(lines: Iterable[str | None]) -> Graph:
    graph = {name: set() for line in lines for name in fields(line)}
    for person, *friends in filter(None, map(fields, lines)):
        for friend in set(friends) - {person}:
            graph[person].add(friend)
            graph[friend].add(person)
    return graph


def shortest_distances(graph: Graph, source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for person in queue:
        for friend in graph[person] - distances.keys():
            distances[friend] = distances[person] + 1
            queue.append(friend)
    return distances


def core_numbers(graph: Graph) -> dict[str, int]:
    cores, remaining, k = {}, set(graph), 0
    while remaining:
        person = min(remaining, key=lambda name: len(graph[name] & remaining))
        cores[person] = k = max(k, len(graph[person] & remaining))
        remaining.remove(person)
    return cores


def k_truss(graph: Graph, min_mutual: int) -> list[tuple]:
    pruned = {
        a: {b for b in graph[a] if len(graph[a] & graph[b]) >= min_mutual}
        for a in graph
    }
    if pruned != graph:
        return k_truss(pruned, min_mutual)
    return [(a, b, len(graph[a] & graph[b])) for a in graph for b in graph[a] if a < b]


def propagate_labels(graph: Graph, iterations: int) -> dict[str, str]:
    labels = {person: person for person in graph}
    for _ in range(iterations):
        votes = {
            person: Counter(labels[node] for node in graph[person] | {person})
            for person in graph
        }
        labels = {
            person: min((-n, label) for label, n in counts.items())[1]
            for person, counts in votes.items()
        }
    return labels


def pagerank(weights: Mapping[str, Mapping[str, float]]) -> dict[str, float]:
    """Compute exact PageRank scores from each node's outgoing edge weights."""
    index = {node: position for position, node in enumerate(weights)}
    n = len(index)
    transition = np.full((n, n), 1 / n)
    for node, targets in weights.items():
        if targets:
            transition[:, index[node]] = np.array(
                [targets.get(target, 0) for target in index]
            ) / sum(targets.values())
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n)
            ).tolist(),
        )
    )


def suggestions(graph: Graph, k: int) -> list[tuple]:
    rows = []
    for person, friends in graph.items():
        mutual_counts = Counter(
            candidate
            for friend in friends
            for candidate in graph[friend] - friends - {person}
        )
        top_k = sorted(
            (-n, candidate) for candidate, n in mutual_counts.items() if n > 1
        )[:k]
        rows += [
            (person, rank, candidate, -n)
            for rank, (n, candidate) in enumerate(top_k, 1)
        ]
    return rows


def naive_bayes(
    training: Sequence[tuple[str, Sequence[str]]], line: Sequence[str]
) -> tuple[str, float]:
    vocabulary = {word for _, text in training for word in text}
    scores = {}
    for source, n_lines in Counter(source for source, _ in training).items():
        counts = Counter(
            word for label, text in training if label == source for word in text
        )
        smoothed_total = counts.total() + len(vocabulary)
        log_likelihood = sum(
            math.log((counts[word] + 1) / smoothed_total)
            for word in line
            if word in vocabulary
        )
        scores[source] = math.log(n_lines / len(training)) + log_likelihood
    return min(
        (source, score)
        for source, score in scores.items()
        if score >= max(scores.values()) - 1e-6
    )
