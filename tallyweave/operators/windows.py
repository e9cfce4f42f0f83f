"""Build the forward window of each item occurrence, for use cases that need more than pair counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    expr,
    inline,
    posexplode_outer,
    size,
    sort_array,
)

from tallyweave.operators.followers import explode_anchors


def build_occurrence_windows(sequences: DataFrame) -> DataFrame:
    """Replace ``items`` with ``(pos, u, window)``, one row per position except a sequence's last.

    Windows are sliced between consecutive positions of ``u``, so nothing outside them is copied.
    """
    passthrough_cols = [column for column in sequences.columns if column != "items"]
    anchored = explode_anchors(
        sequences.withColumn("items", array_compact("items")), passthrough_cols
    )
    bounds_expr = "array_append(filter(sequence(0, size(items) - 1), p -> items[p] = u), size(items))"
    windows_expr = """
        transform(
            filter(bounds, p -> p < size(items) - 1),
            (p, i) -> struct(bigint(p) as pos, slice(items, p + 2, bounds[i + 1] - p - 1) as window))
    """
    exploded = anchored.withColumn("bounds", expr(bounds_expr)).select(
        *passthrough_cols, "u", inline(expr(windows_expr))
    )
    return exploded.select(*passthrough_cols, "pos", "u", "window")


def build_neighbor_pairs(sequences: DataFrame) -> DataFrame:
    """Replace ``items`` with ``(pos, u, v_pos, v)``, one row per occurrence and position in its window."""
    windows = build_occurrence_windows(sequences)
    passthrough_cols = [column for column in windows.columns if column != "window"]
    pairs = windows.select(
        *passthrough_cols, posexplode_outer("window").alias("offset", "v")
    ).filter("v is not null")
    return pairs.select(*passthrough_cols, expr("pos + offset + 1 as v_pos"), "v")


def build_occurrence_stripes(sequences: DataFrame) -> DataFrame:
    """Replace ``items`` with ``(pos, u, window_size, stripe)``, where the stripe counts the window's items.

    Counts come from run-length encoding the sorted window, which avoids a shuffle and keeps the keys sorted.
    """
    run_ends_expr = """
        filter(transform(window, (v, i) -> i + 1), stop -> not (window[stop - 1] <=> get(window, stop)))
    """
    stripe_expr = """
        map_from_arrays(
            transform(run_ends, stop -> window[stop - 1]),
            transform(run_ends, (stop, i) -> bigint(stop - coalesce(get(run_ends, i - 1), 0))))
    """
    return (
        build_occurrence_windows(sequences)
        .withColumn("window", sort_array("window"))
        .withColumn("run_ends", expr(run_ends_expr))
        .withColumns(
            {"window_size": size("window").cast("bigint"), "stripe": expr(stripe_expr)}
        )
        .drop("window", "run_ends")
    )
