"""End-to-end tests for the report jobs, from text input to text output."""

import gzip
from collections import Counter
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count_distinct

from tallyweave.jobs import reports
from tallyweave.plans import graph, purchases, sequences, text
from tallyweave.plans.reports import republish_report
from tallyweave.sources.files import FileSystem
from tallyweave.sources.store import Store
from tallyweave.sources.text_files import read_lines
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import read_column, read_records, make_log_line

CORPUS = """\
one six three
two three five
two six four six five
three six four
four five five six
four five six"""
WORD_REPORT = ["five\t5", "four\t4", "one\t1", "six\t6", "three\t3", "two\t2"]
# Synthetic requests from IP addresses reserved for documentation.
LOG = "\n".join(
    [
        make_log_line("192.0.2.1", size="100"),
        make_log_line("192.0.2.1", size="251"),
        make_log_line("192.0.2.1", size="-"),
        make_log_line("192.0.2.2", size="0"),
        make_log_line("192.0.2.3", size="-"),
        make_log_line("192.0.2.4") + ' "-" "agent/1.0"',
    ]
)
PURCHASES = """\
B11 C31 D76 A12 B11 C31 D76 C31 A10 B12 D76 C31
D76 D76 B12 B11 C31 D76 B12  C31 B11 A12 C31 B12"""
FOLLOWER_COUNTS = {
    "A10": {"B12": 1, "C31": 1, "D76": 1},
    "A12": {"A10": 1, "B11": 1, "B12": 2, "C31": 4, "D76": 2},
    "B11": {"A10": 1, "A12": 2, "B12": 3, "C31": 7, "D76": 4},
    "B12": {"A12": 1, "B11": 2, "C31": 4, "D76": 2},
    "C31": {"A10": 1, "A12": 2, "B11": 2, "B12": 3, "D76": 4},
    "D76": {"A10": 1, "A12": 2, "B11": 3, "B12": 4, "C31": 6},
}
FOLLOWER_SHARES = {
    u: {v: n / sum(row.values()) for v, n in row.items()}
    for u, row in FOLLOWER_COUNTS.items()
}
FRIENDS = """\
A B C D
B A C D E
C A B D E
D A B C E
E B C D"""


def read_shards(store: Store) -> list[list[str]]:
    """Return the lines of each file in the output directory, skipping hidden and metadata files."""
    return [
        path.read_text(encoding="utf-8").split("\n")[:-1]
        for path in sorted(Path(store.folder).glob("[!_.]*"))
    ]


@pytest.fixture
def run(spark, tmp_path_factory, tmp_path):
    """Write each text to its own input subdirectory and run a job. All runs share one output directory."""

    def run_job(job: str, *texts: str, shards: int = 1) -> Store:
        input_dir = tmp_path_factory.mktemp("input")
        for batch_id, content in enumerate(texts):
            (input_dir / f"batch {batch_id}").mkdir()
            (input_dir / f"batch {batch_id}" / "lines.txt").write_text(
                content, encoding="utf-8"
            )
        return reports.run_report(spark, job, str(input_dir), str(tmp_path), shards)

    return run_job


@pytest.mark.parametrize("job", ["word_count", "word_count_merged"])
def test_word_count(run, job):
    assert read_shards(run(job, CORPUS)) == [WORD_REPORT]


@pytest.mark.parametrize("job", ["host_mean_bytes", "host_mean_bytes_merged"])
def test_host_means_and_rejected_lines(run, job):
    store = run(job, LOG)
    assert read_shards(store) == [["192.0.2.1\t175.5", "192.0.2.2\t0.0"]]
    assert_rows(
        store.read(reports.REJECTED_LINES).select("raw"),
        [("-",), ("-",), ('"agent/1.0"',)],
    )


def test_merged_mean_is_weighted_and_does_not_overflow(run):
    store = run(
        "host_mean_bytes_merged",
        "h 1\nh 2\nh 3\nbig 2147483647",
        "h 10\nbig 2147483647",
    )
    assert read_shards(store) == [["big\t2.147483647E9", "h\t4.0"]]
    assert_rows(
        store.read(reports.BATCH_HOST_STATES).filter("host = 'h'").select("total", "n"),
        [(6, 3), (10, 1)],
    )


def test_pairs(run):
    expected = [
        f"({u}:{v})\t{freq}"
        for u, row in FOLLOWER_SHARES.items()
        for v, freq in row.items()
    ]
    assert read_shards(run("relative_freq_pairs", PURCHASES)) == [expected]


def test_pairs_sort_by_item_and_treat_asterisk_as_literal(run):
    expected = [
        "(*:B)\t1.0",
        "(A:*)\t0.5",
        "(A:B)\t0.5",
        "(A1:!)\t1.0E-4",
        "(A1:x)\t0.9999",
    ]
    (lines,) = read_shards(run("relative_freq_pairs", "A * B\nA1 !\nA1" + " x" * 9_999))
    assert lines == expected


@pytest.mark.parametrize(
    "job, empty_maps",
    [("relative_freq_stripes", ["X\t{ }"]), ("relative_freq_hybrid", [])],
)
def test_stripes(run, job, empty_maps):
    maps = [
        f"{u}\t{{ {', '.join(f'{v}={freq}' for v, freq in row.items())} }}"
        for u, row in FOLLOWER_SHARES.items()
    ]
    assert read_shards(run(job, PURCHASES, "X X\nZ")) == [maps + empty_maps]


def test_mutual_friends(run):
    expected = [
        "(10, 9)\t[ ]",
        "(A, B)\t[ C, D ]",
        "(A, C)\t[ B, D ]",
        "(A, D)\t[ B, C ]",
        "(B, C)\t[ A, D, E ]",
        "(B, D)\t[ A, C, E ]",
        "(B, E)\t[ C, D ]",
        "(C, D)\t[ A, B, E ]",
        "(C, E)\t[ B, D ]",
        "(D, E)\t[ B, C ]",
    ]
    assert read_shards(run("mutual_friends", FRIENDS, "9 10\n\n   \n10 9")) == [
        expected
    ]


def test_shards_are_sorted_and_partitioned_by_item(run):
    shards = read_shards(run("relative_freq_pairs", PURCHASES, shards=8))
    items_per_shard = [{line[1:4] for line in shard} for shard in shards]
    assert 1 < len(shards) <= 8
    assert all(shard == sorted(shard) for shard in shards)
    assert sorted(item for items in items_per_shard for item in items) == sorted(
        FOLLOWER_COUNTS
    )


def test_run_overwrites_all_previous_output(spark, run, tmp_path):
    run("host_mean_bytes", LOG, shards=3)
    run("word_count", "new")
    store = Store(spark, str(tmp_path))
    assert list(store.current_folders()) == ["report"]
    assert read_shards(store) == [["new\t1"]]


def test_interrupted_run_preserves_previous_report_and_can_be_retried(
    spark, run, tmp_path, stop_before_commit
):
    run("word_count", "old")
    with stop_before_commit():
        run("word_count", "new")
    assert read_shards(Store(spark, str(tmp_path))) == [["old\t1"]]
    assert read_shards(run("word_count", "new")) == [["new\t1"]]


@pytest.mark.parametrize("renames", range(1, 7))
def test_interrupted_rename_never_mixes_old_and_new_output(
    spark, run, tmp_path, renames
):
    run("word_count", "old older oldest", shards=2)
    original_rename = FileSystem.rename
    call_counter = count()

    def rename_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if next(call_counter) == renames:
            raise InterruptedError
        original_rename(fs, source, target)

    with patch.object(FileSystem, "rename", rename_or_fail), pytest.raises(
        InterruptedError
    ):
        run("word_count", CORPUS, shards=9)
    assert_rows(read_lines(spark, str(tmp_path)), zip(WORD_REPORT))
    visible_lines = [
        line for shard in read_shards(Store(spark, str(tmp_path))) for line in shard
    ]
    assert len({line.startswith("old") for line in visible_lines}) <= 1
    assert len(visible_lines) == 3 or not (tmp_path / "_SUCCESS").exists()
    assert read_shards(run("word_count", CORPUS)) == [WORD_REPORT]
    assert (tmp_path / "_SUCCESS").exists()


def test_output_dir_with_unmanaged_files_is_rejected_and_unchanged(run, tmp_path):
    (tmp_path / "part-00000").write_text("not ours")
    with pytest.raises(ValueError, match="no job of this library"):
        run("word_count", CORPUS)
    assert [path.name for path in tmp_path.iterdir()] == ["part-00000"]


def test_republished_report_leaves_no_stale_output(spark, odd_tables):
    lines = read_records(odd_tables, "text_lines")
    last_day = max(row["received_at"] for row in lines).date()
    rows_by_run = {
        1: [row for row in lines if row["received_at"].date() < last_day],
        2: lines,
    }
    counts = Counter(
        (run_no, word)
        for run_no, rows in rows_by_run.items()
        for row in rows
        for word in brute_force.split_words(row["line"])
    )
    result_df = republish_report(spark, odd_tables)
    assert_rows(result_df.drop("file_name"), [(*key, n) for key, n in counts.items()])
    n_files = dict(
        collect_rows(result_df.groupBy("run_no").agg(count_distinct("file_name")))
    )
    assert n_files[1] <= 4 and n_files[2] <= 2


@pytest.mark.parametrize(
    "query", [purchases.customer_sequences, graph.symmetric_friend_lists]
)
def test_line_export_is_idempotent(
    spark, odd_tables, tmp_path, stop_before_commit, query
):
    export_dir = str(tmp_path / "lines")
    expected = collect_rows(query(spark, odd_tables, export_dir).select("line"))
    query(spark, odd_tables, export_dir)
    with stop_before_commit():
        query(spark, odd_tables, export_dir)
    assert_rows(spark.read.text(export_dir), expected)
    word_counts = Counter(
        word for (line,) in expected for word in brute_force.split_words(line)
    )
    report_store = reports.run_report(
        spark, "word_count", export_dir, str(tmp_path / "report")
    )
    assert read_shards(report_store) == [
        [f"{word}\t{n}" for word, n in sorted(word_counts.items())]
    ]


@pytest.mark.parametrize(
    "job, source, target, shards, error, message",
    [
        ("word_count", "missing", "out", 1, FileNotFoundError, "no input"),
        ("word_count", "data/in", "out", 0, ValueError, "at least 1"),
        ("word_count", "data/in", "data/in", 1, ValueError, "contains the input"),
        (
            "word_count",
            "data/in/*.txt",
            "data/../data/",
            1,
            ValueError,
            "contains the input",
        ),
        ("word_count", "data/in", "data/in/out", 1, ValueError, "inside the input"),
        ("unheard_of", "data/in", "out", 1, ValueError, "unknown job"),
    ],
)
def test_rejects_invalid_arguments(
    spark, tmp_path, job, source, target, shards, error, message
):
    (tmp_path / "data/in").mkdir(parents=True)
    (tmp_path / "data/in/lines.txt").write_text(CORPUS)
    with pytest.raises(error, match=message):
        reports.run_report(
            spark, job, f"{tmp_path}/{source}", f"{tmp_path}/{target}", shards
        )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "lines.txt"
    ]


def test_read_lines_preserves_line_content(spark, tmp_path):
    (tmp_path / "mixed.txt").write_bytes(
        '\ufeffa\r\n\r"b" \rc\u2028\vd\n\nno end'.encode()
    )
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"a\n"))
    expected = ["a", "", '"b" ', "c\u2028\vd", "", "no end", "a"]
    assert_rows(read_lines(spark, str(tmp_path)), zip(expected))


def test_vocabulary_is_globally_sorted_across_shards(spark, odd_tables, tmp_path):
    sorted_rows = sorted(
        collect_rows(text.sorted_vocabulary(spark, odd_tables, str(tmp_path))),
        key=lambda row: row[2],
    )
    shards = read_shards(Store(spark, str(tmp_path)))
    assert len(shards) > 1
    assert [line for shard in shards for line in shard] == [
        f"{word}\t{n}" for word, n, _ in sorted_rows
    ]


def test_sharded_pair_counts(spark, odd_tables):
    rows = collect_rows(sequences.sharded_pair_counts(spark, odd_tables))
    expected = brute_force.pair_counts(
        map(brute_force.fields, read_column(odd_tables, "purchase_sequences"))
    )
    assert {(u, v): n for u, v, n, _, _ in rows} == expected
    assert {shard for *_, shard, _ in rows} == set(range(8))
    assert len({(u, shard) for u, _, _, shard, _ in rows}) == len({u for u, *_ in rows})
    for shard_id in range(8):
        row_numbers = [
            row_no for *_, shard, row_no in sorted(rows) if shard == shard_id
        ]
        assert row_numbers == list(range(1, len(row_numbers) + 1))
    with pytest.raises(ValueError, match="at least 1"):
        sequences.sharded_pair_counts(spark, odd_tables, shards=0)
