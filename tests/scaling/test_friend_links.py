"""Tests that labelled examples are built without shuffling name strings for each pair."""

from tallyweave.models import friend_links
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.graph.friendships import FriendGraph
from tallyweave.sources.store import Store
from tallyweave.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.tables import make_timestamp, create_df


def test_labelled_examples_use_numeric_ids(spark, tmp_path, monkeypatch):
    lines = [
        (0, make_timestamp(0), "a m n"),
        (1, make_timestamp(0), "b m n"),
        (2, make_timestamp(9), "a b newcomer"),
    ]
    adjacency = parse_adjacency(create_df(spark, lines, SCHEMAS["friend_lists"]))
    captured_dfs = []
    count_by = friend_links.count_by
    monkeypatch.setattr(
        friend_links,
        "count_by",
        lambda df, keys: captured_dfs.append(df) or count_by(df, keys),
    )
    monkeypatch.setattr(
        friend_links, "_regress", lambda *_: friend_links.UNFITTED_COEFFICIENTS
    )
    friend_links.fit(
        Store(spark, str(tmp_path)), adjacency, FriendGraph.from_lists(adjacency)
    )
    examples = captured_dfs[0].selectExpr(
        "typeof(person)", "n_mutual", "candidate_traits.listed", "label"
    )
    assert_rows(examples, [("bigint", 2, True, 1.0), ("bigint", 2, False, 0.0)] * 2)
