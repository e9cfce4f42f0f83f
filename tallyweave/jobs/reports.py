"""Jobs that turn a folder of text files into a sorted, sharded ``key<TAB>value`` report.

Each job writes its report files to the root of its output folder and any auxiliary tables to subfolders. Keys and
values may contain the report's delimiters, so jobs with composite keys or values also publish a typed table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators.access_log import parse_access_log, rejected_log_lines
from tallyweave.operators.followers import (
    pair_counts,
    parse_sequences,
    relative_frequencies,
)
from tallyweave.operators.friend_lists import parse_adjacency
from tallyweave.operators.hosts import (
    avg_bytes_by_host,
    merge_avg_states,
    aggregate_size_states,
)
from tallyweave.operators.intersections import mutual_friends
from tallyweave.operators.reports import (
    ReportLayout,
    validate_shard_count,
    shard_by_key,
    with_report_line,
)
from tallyweave.operators.stripes import (
    count_stripes,
    pairs_to_stripes,
    with_relative_freqs,
)
from tallyweave.operators.words import merge_word_counts, word_count
from tallyweave.sources.files import FileSystem
from tallyweave.sources.store import Store, Table
from tallyweave.sources.text_files import LINE_SCHEMA, read_batched_lines, read_lines

REPORT = Table("report", LINE_SCHEMA, file_format="text", at_top=True)
REJECTED_LINES = Table("rejected_lines", "line string, raw string")
BATCH_WORD_COUNTS = Table("batch_word_counts", "batch string, word string, n bigint")
WORD_COUNTS = Table("word_counts", "word string, n bigint, n_batches bigint")
BATCH_HOST_STATES = Table(
    "batch_host_states", "batch string, host string, total bigint, n bigint"
)
HOST_MEANS = Table(
    "host_means",
    "host string, total bigint, n bigint, n_batches bigint, avg_bytes double",
)
PAIR_FREQUENCIES = Table("pair_shares", "u string, v string, n bigint, rel_freq double")
STRIPES = Table(
    "stripes", "u string, stripe map<string, bigint>, shares map<string, double>"
)
MUTUAL_FRIENDS = Table("mutual_friends", "a string, b string, mutual array<string>")

# Output line formats: `word<TAB>3`, `host<TAB>175.5`, `(u:v)<TAB>0.25`, `u<TAB>{ v=0.25, w=0.75 }` and
# `(a, b)<TAB>[ x, y ]`.
WORD_LAYOUT = ReportLayout(("word",), "n")
HOST_LAYOUT = ReportLayout(("host",), "avg_bytes")
PAIR_LAYOUT = ReportLayout(("u", "v"), "rel_freq", separator=":", shard_by=("u",))
STRIPE_LAYOUT = ReportLayout(("u",), "shares")
FRIEND_LAYOUT = ReportLayout(("a", "b"), "mutual", separator=", ")


def run_report(
    spark: SparkSession,
    job: str,
    input_path: str,
    output_folder: str,
    n_shards: int = 1,
) -> Store:
    """Run one of ``REPORT_JOBS`` and publish its report, replacing any existing one.

    Each shard is sorted and written by a single task, so increase ``n_shards`` for large reports.
    """
    if job not in REPORT_JOBS:
        raise ValueError(f"unknown job {job!r}; choose one of {', '.join(REPORT_JOBS)}")
    validate_shard_count(n_shards)
    validate_paths(spark, input_path, output_folder)
    compute_fn, layout = REPORT_JOBS[job]
    store = Store(spark, output_folder)
    with store.transaction("a report"):
        store.clear()
        write_report(store, compute_fn(store, input_path), layout, n_shards)
    return store


def write_report(
    store: Store, result: DataFrame, layout: ReportLayout, n_shards: int = 1
) -> None:
    """Write ``result`` as the store's report, in at most ``n_shards`` text files, each sorted by key."""
    sharded = shard_by_key(
        result, n_shards, by=layout.shard_by or layout.keys, order=layout.keys
    )
    store.replace(REPORT, with_report_line(sharded, layout))


def validate_paths(spark: SparkSession, input_path: str, output_folder: str) -> None:
    """Raise if the input is missing or if either the input or output path contains the other."""
    inputs = FileSystem(spark, input_path).matches(input_path)
    if not inputs:
        raise FileNotFoundError(f"there is no input at {input_path}")
    output = FileSystem(spark, output_folder).qualified(output_folder).rstrip("/") + "/"
    for path in (path.rstrip("/") + "/" for path in inputs):
        if path.startswith(output):
            raise ValueError(f"the output folder {output_folder} contains the input")
        if output.startswith(path):
            raise ValueError(f"the output folder {output_folder} lies inside the input")


def _word_count(store: Store, path: str) -> DataFrame:
    """Count every word."""
    return word_count(read_lines(store.spark, path))


def _word_count_merged(store: Store, path: str) -> DataFrame:
    """Store partial word counts per input subfolder, then merge them into totals."""
    partial_counts = word_count(read_batched_lines(store.spark, path), ["batch"])
    return store.replace(
        WORD_COUNTS, merge_word_counts(store.replace(BATCH_WORD_COUNTS, partial_counts))
    )


def _host_mean_bytes(store: Store, path: str) -> DataFrame:
    """Compute the mean response size per host and store lines without a size as rejected lines."""
    log = read_lines(store.spark, path)
    store.replace(REJECTED_LINES, rejected_log_lines(log))
    return avg_bytes_by_host(parse_access_log(log))


def _host_mean_bytes_merged(store: Store, path: str) -> DataFrame:
    """Store a partial sum and count per input subfolder and host, then merge them into mean response sizes."""
    log = read_batched_lines(store.spark, path)
    store.replace(REJECTED_LINES, rejected_log_lines(log))
    states = store.replace(
        BATCH_HOST_STATES, aggregate_size_states(parse_access_log(log), ["batch"])
    )
    return store.replace(HOST_MEANS, merge_avg_states(states))


def _relative_freq_pairs(store: Store, path: str) -> DataFrame:
    """For each item pair (u, v), compute the relative frequency of v among the items following u."""
    counts = pair_counts(parse_sequences(read_lines(store.spark, path)))
    return store.replace(PAIR_FREQUENCIES, relative_frequencies(counts))


def _relative_freq_stripes(store: Store, path: str) -> DataFrame:
    """Build a map of follower relative frequencies per item, empty if the item is followed only by itself."""
    return store.replace(
        STRIPES,
        with_relative_freqs(
            count_stripes(parse_sequences(read_lines(store.spark, path)))
        ),
    )


def _relative_freq_hybrid(store: Store, path: str) -> DataFrame:
    """Count item pairs, then aggregate them into a relative frequency map for each item that has followers."""
    counts = pair_counts(parse_sequences(read_lines(store.spark, path)))
    return store.replace(STRIPES, with_relative_freqs(pairs_to_stripes(counts)))


def _mutual_friends(store: Store, path: str) -> DataFrame:
    """Find the mutual friends of each (person, friend) pair in the friend lists."""
    return store.replace(
        MUTUAL_FRIENDS, mutual_friends(parse_adjacency(read_lines(store.spark, path)))
    )


REPORT_JOBS: dict[str, tuple[Callable[[Store, str], DataFrame], ReportLayout]] = {
    "word_count": (_word_count, WORD_LAYOUT),
    "word_count_merged": (_word_count_merged, WORD_LAYOUT),
    "host_mean_bytes": (_host_mean_bytes, HOST_LAYOUT),
    "host_mean_bytes_merged": (_host_mean_bytes_merged, HOST_LAYOUT),
    "relative_freq_pairs": (_relative_freq_pairs, PAIR_LAYOUT),
    "relative_freq_stripes": (_relative_freq_stripes, STRIPE_LAYOUT),
    "relative_freq_hybrid": (_relative_freq_hybrid, STRIPE_LAYOUT),
    "mutual_friends": (_mutual_friends, FRIEND_LAYOUT),
}
