"""An item-to-item recommender based on co-occurrence in customers' purchase histories.

Scoring joins each customer's items to short neighbour lists. A matrix factorisation model would have to score
every customer against every item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from tallyweave.operators.grouping import (
    count_by,
    grand_total,
    join_skewed_lookup,
    top_k_per_group,
)
from tallyweave.operators.ordering import with_row_number
from tallyweave.operators.recommendations import (
    score_unowned_items,
    with_candidate_items,
)
from tallyweave.sources.scratch import materialize
from tallyweave.sources.store import Store, Table

NEIGHBOURS = Table("item_neighbours", "u string, v string, weight double")
POPULARITY = Table(
    "item_popularity", "item string, sales_rank bigint, buyers bigint, share double"
)

# Two items co-occur if they are at most this many positions apart in a customer's first purchases. Pairing all of
# a customer's items would let a shared account link the whole catalogue, at quadratic cost.
CONTEXT_WINDOW = 12
NEIGHBOURS_PER_ITEM = 30
# Added to an item's buyer count to down-weight evidence from very few buyers.
SHRINKAGE = 3


def first_purchases(purchases: DataFrame) -> DataFrame:
    """Return ``(customer_id, item, purchase_no)``: each customer's distinct items, numbered by first purchase time."""
    earliest_purchases = purchases.groupBy("customer_id", "item").agg(
        F.min("bought_at").alias("bought_at")
    )
    numbered = with_row_number(
        earliest_purchases,
        keys=["customer_id"],
        order=["bought_at", "item"],
        name="purchase_no",
    )
    return materialize(numbered.drop("bought_at"))


def fit(
    store: Store,
    owned_items: DataFrame,
    window_size: int = CONTEXT_WINDOW,
    num_neighbours: int = NEIGHBOURS_PER_ITEM,
    shrinkage: float = SHRINKAGE,
) -> None:
    """Store each item's popularity and top neighbours, weighted by the fraction of its buyers who also bought them.

    Every purchase is used, and is paired with the same customer's next ``window_size`` first purchases.
    """
    buyer_counts = count_by(owned_items, ["item"], "buyers")
    ranked = with_row_number(
        buyer_counts, keys=[], order=[desc("buyers"), "item"], name="sales_rank"
    )
    popularity = store.replace(
        POPULARITY,
        ranked.withColumn("share", col("buyers") / grand_total(owned_items, lit(1))),
    )

    window_positions = owned_items.selectExpr(
        "customer_id",
        "item as earlier",
        f"explode(sequence(purchase_no + 1, purchase_no + {window_size})) as purchase_no",
    )
    pairs = window_positions.join(owned_items, ["customer_id", "purchase_no"])
    pair_counts = count_by(
        pairs.selectExpr("stack(2, earlier, item, item, earlier) as (u, v)"), ["u", "v"]
    )
    top_neighbours = top_k_per_group(
        pair_counts, ["u"], [desc("n"), xxhash64("u", "v")], num_neighbours
    )
    with_buyers = join_skewed_lookup(
        top_neighbours, popularity.selectExpr("item as u", "buyers"), ["u"]
    )
    store.publish(
        NEIGHBOURS,
        with_buyers.withColumn("weight", col("n") / (col("buyers") + shrinkage)),
    )


def recommend(store: Store, owned_items: DataFrame, k: int = 10) -> DataFrame:
    """Return each customer's top ``k`` unpurchased items as ``(customer_id, place, item, score)``.

    Best sellers backfill the list. A customer with m items gets the top m + ``k`` as candidates, so at least ``k``
    are new: the first owned item expands to ``k`` + 1 sales ranks, and each later item adds one more.
    """
    neighbour_candidates = with_candidate_items(
        owned_items.selectExpr("customer_id", "item as u"), store.read(NEIGHBOURS)
    )
    ranks_expr = f"explode(sequence(if(purchase_no = 1, 1, purchase_no + {k}), purchase_no + {k})) as sales_rank"
    best_sellers = store.read(POPULARITY).selectExpr(
        "sales_rank", "array(struct(item, share as weight)) as proposed"
    )
    popular_candidates = join_skewed_lookup(
        owned_items.selectExpr("customer_id", "item as u", ranks_expr),
        best_sellers,
        ["sales_rank"],
    )
    scores = score_unowned_items(
        neighbour_candidates.unionByName(popular_candidates.drop("sales_rank")),
        "customer_id",
    )
    top_items = top_k_per_group(scores, ["customer_id"], [desc("score"), "item"], k)
    return top_items.select("customer_id", "place", "item", "score")
