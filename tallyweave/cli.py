"""Run reports, incremental loads, streams and predefined queries. Exits with a non-zero code on failure."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tallyweave.jobs import daily_loads, friend_loads, log_loads
from tallyweave.jobs.reports import REPORT, REPORT_JOBS, validate_paths, run_report
from tallyweave.plans.catalog import QUERIES, accepts_output_folder
from tallyweave.session import build_session
from tallyweave.sources.scratch import scratch_scope
from tallyweave.sources.store import Store, Table
from tallyweave.sources.tables import SCHEMAS
from tallyweave.streaming import friends, logs, purchases, words
from tallyweave.streaming.runner import start_stream

# Maps each job name to its load function and source table.
LOAD_JOBS = {
    "word_counts": (daily_loads.load_word_counts, "text_lines"),
    "rolling_shares": (daily_loads.load_rolling_shares, "purchase_sequences"),
    "requests": (log_loads.load_requests, "access_log"),
    "host_day_states": (log_loads.load_host_day_states, "access_log"),
    "friend_lists": (friend_loads.load_friend_lists, "friend_lists"),
    "friend_list_history": (friend_loads.load_list_history, "friend_lists"),
    "mutual_friends": (friend_loads.refresh_mutual_friends, "friend_lists"),
}
STREAM_JOBS = {
    "word_count": words.WORD_COUNT,
    "trending_words": words.TRENDING_WORDS,
    "host_mean_bytes": logs.HOST_MEAN_BYTES,
    "hourly_traffic": logs.HOURLY_TRAFFIC,
    "host_bursts": logs.HOST_BURSTS,
    "host_sessions": logs.HOST_SESSIONS,
    "relative_freq": purchases.RELATIVE_FREQ,
    "customer_pair_counts": purchases.CUSTOMER_PAIR_COUNTS,
    "mutual_friends": friends.MUTUAL_FRIENDS,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(build_session(f"tallyweave {args.command}"), args)


def _run_report_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn text files into a sorted, sharded text report."""
    _print_tables(run_report(spark, args.job, args.input, args.output, args.shards))


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load one batch of Parquet data into the output tables."""
    validate_paths(spark, args.input, args.output)
    load_fn, source_table = LOAD_JOBS[args.job]
    store = Store(spark, args.output)
    load_fn(store, spark.read.schema(SCHEMAS[source_table]).parquet(args.input))
    _print_tables(store)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the output tables as Parquet files arrive in a folder."""
    validate_paths(spark, args.input, args.output)
    options = {"files_per_batch": args.files_per_batch, "interval": args.interval}
    start_stream(
        spark, STREAM_JOBS[args.job], args.input, args.output, **options
    ).awaitTermination()
    _print_tables(Store(spark, args.output))


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables and write its output to the `result` table."""
    options = {"output": args.output} if accepts_output_folder(args.job) else {}
    with scratch_scope(spark):
        result = QUERIES[args.job](spark, args.input, **options)
        store = Store(spark, args.output)
        store.publish(
            Table(
                "result", ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
            ),
            result,
        )
    _print_tables(store)


def _run_show_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print an output folder's current table locations and the first lines of its report."""
    store = Store(spark, args.output)
    if args.superseded:
        for folder in store.superseded_folders():
            print(folder)
        return
    _print_tables(store)
    for (line,) in store.read(REPORT).take(args.lines):
        print(line)


def _print_tables(store: Store) -> None:
    for name, folders in store.current_folders().items():
        for folder in folders:
            print(f"{name}\t{folder}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable, jobs: Mapping[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run)
        if jobs:
            command.epilog = "jobs:\n" + "\n".join(
                f"  {job}\n      {_get_docstring_summary(func)}"
                for job, func in jobs.items()
            )
            command.add_argument(
                "job", choices=jobs, metavar="job", help="one of the jobs below"
            )
            command.add_argument("input", help="where to read from")
        command.add_argument("output", help="the folder that holds the job's tables")
        return command

    report = add_command(
        "report",
        _run_report_command,
        {name: compute_fn for name, (compute_fn, _) in REPORT_JOBS.items()},
    )
    report.add_argument(
        "shards",
        type=int,
        nargs="?",
        default=1,
        help="the most files to write (default: 1)",
    )
    add_command(
        "load",
        _run_load_command,
        {name: load_fn for name, (load_fn, _) in LOAD_JOBS.items()},
    )
    stream = add_command(
        "stream", _stream, {name: job.apply for name, job in STREAM_JOBS.items()}
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take in at a time"
    )
    stream.add_argument(
        "--interval",
        help="keep running and look for files this often, e.g. '5 minutes'",
    )
    add_command("query", _run_query_command, QUERIES)
    show = add_command("show", _run_show_command)
    show.add_argument(
        "--lines",
        type=int,
        default=20,
        help="how many report lines to print (default: 20)",
    )
    show.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that no table uses any more",
    )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
