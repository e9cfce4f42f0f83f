"""Friendship link prediction with logistic regression.

Training uses a temporal split of the friend lists: features come from the graph excluding the latest week, and
labels from the friendships added that week. Candidates are non-friends with at least two mutual friends.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tallyweave.operators.graph.friendships import FriendGraph, map_column_values
from tallyweave.operators.graph.suggestions import (
    CandidateScoring,
    get_top_candidates,
    rank_candidates,
)
from tallyweave.operators.grouping import count_by
from tallyweave.operators.holdout import split_latest_days
from tallyweave.sources.scratch import materialize, materialize_with_metrics
from tallyweave.sources.store import Store, Table
from tallyweave.sources.tables import literal_table

COEFFICIENTS = Table("link_coefficients", "feature string, coefficient double")

# People who have not exported a friend list yet are the most likely to have unobserved friendships.
FEATURES = {
    "log_mutual": "ln(n_mutual)",
    "overlap": "n_mutual / (person_traits.n_friends + candidate_traits.n_friends - n_mutual)",
    "log_fewer_friends": "ln(least(person_traits.n_friends, candidate_traits.n_friends))",
    "log_more_friends": "ln(greatest(person_traits.n_friends, candidate_traits.n_friends))",
    "one_unlisted": "double(person_traits.listed <> candidate_traits.listed)",
    "both_unlisted": "double(not person_traits.listed and not candidate_traits.listed)",
}
# Constrained to non-negative coefficients, so an additional mutual friend never lowers a pair's score.
RISING_FEATURES = ("log_mutual", "overlap")
INTERCEPT = "intercept"
# Fallback when the training data has only one class and no model can be fitted: rank by mutual friends alone.
UNFITTED_COEFFICIENTS = {INTERCEPT: -4.0, "log_mutual": 1.0}
EXAMPLES_PER_PERSON = 100


def fit(
    store: Store,
    friend_lists: DataFrame,
    graph: FriendGraph,
    examples_per_person: int = EXAMPLES_PER_PERSON,
    reg_param: float = 1e-3,
) -> None:
    """Fit and store the coefficients, given friend lists with a ``received_at`` column and their full graph.

    The training examples are each person's top ``examples_per_person`` non-friends by mutual friend count. The
    ``fitted`` flag in the store's progress records whether a model was fitted, which needs an example of each class.
    """
    train_lists, _ = split_latest_days(friend_lists, "received_at")
    train_graph = FriendGraph.from_lists(train_lists)
    indexed_graph, names = train_graph.numbered()
    id_mapping = names.select("name", "number")
    traits = materialize(
        map_column_values(_traits(train_lists, train_graph), id_mapping, "person")
    )
    pairs = rank_candidates(
        indexed_graph, CandidateScoring(col("n_mutual"), traits), examples_per_person
    )
    friendships = map_column_values(graph.friendships, id_mapping, "a", "b")
    positive_pairs = friendships.selectExpr(
        "stack(2, a, b, b, a) as (person, candidate)", "1D as label"
    )
    labelled = pairs.join(positive_pairs, ["person", "candidate"], "left").fillna(
        {"label": 0.0}
    )
    examples, metrics = materialize_with_metrics(
        count_by(
            labelled,
            [*(expr(sql).alias(name) for name, sql in FEATURES.items()), "label"],
        ),
        both_outcomes=expr("coalesce(min(label) < max(label), false)"),
    )

    coefficients = (
        _regress(examples, reg_param)
        if metrics["both_outcomes"]
        else UNFITTED_COEFFICIENTS
    )
    store.replace(
        COEFFICIENTS,
        literal_table(store.spark, list(coefficients.items()), COEFFICIENTS.schema),
    )
    store.commit(fitted=metrics["both_outcomes"])


def suggest_friends(
    store: Store, friend_lists: DataFrame, graph: FriendGraph, k: int = 10
) -> DataFrame:
    """Return the stored model's top ``k`` suggestions per person as ``(person, place, candidate, probability)``."""
    coefficients = dict(store.read(COEFFICIENTS).collect())
    intercept = lit(coefficients.pop(INTERCEPT))
    log_odds = sum(
        (expr(FEATURES[feature]) * weight for feature, weight in coefficients.items()),
        intercept,
    )
    top_candidates = get_top_candidates(
        graph, CandidateScoring(log_odds, _traits(friend_lists, graph)), k
    )
    return top_candidates.selectExpr(
        "person", "place", "candidate", "1 / (1 + exp(-score)) as probability"
    )


def _traits(friend_lists: DataFrame, graph: FriendGraph) -> DataFrame:
    list_owners = friend_lists.select("person", lit(True).alias("listed")).distinct()
    people = graph.people.join(list_owners, "person", "left").fillna(False)
    return people.select("person", struct("n_friends", "listed").alias("traits"))


def _regress(examples: DataFrame, reg_param: float) -> dict[str, float]:
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    # Bounds are scaled by each feature's standard deviation, so an infinite bound would be NaN for a constant feature.
    lower_bounds = Matrices.dense(
        1,
        len(FEATURES),
        [0.0 if name in RISING_FEATURES else -1e6 for name in FEATURES],
    )
    regression = LogisticRegression(
        weightCol="n",
        regParam=reg_param,
        tol=1e-5,
        lowerBoundsOnCoefficients=lower_bounds,
    )
    model = regression.fit(assembled)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }
