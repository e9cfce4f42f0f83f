"""Queries that run the text-to-text report jobs on the input tables and return each report's contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    explode_outer,
    expr,
    inline,
    lit,
    map_keys,
    map_values,
    size,
)

from tallyweave.jobs import reports
from tallyweave.operators.holdout import split_latest_days
from tallyweave.operators.reports import (
    format_report,
    parse_number_report,
    with_report_line,
)
from tallyweave.plans.feeds import export_and_run_report
from tallyweave.plans.logs import AVG_BYTES_BY_HOST_SQL
from tallyweave.plans.sql_views import FOLLOWERS, ITEMS, LOG, MUTUAL, WORDS
from tallyweave.plans.text import WORD_COUNT_SQL
from tallyweave.sources.scratch import materialize, new_scratch_path
from tallyweave.sources.tables import read_table
from tallyweave.sources.text_files import LINE_SCHEMA


def word_count_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the word count report and read it back."""
    store = export_and_run_report(
        read_table(spark, tables, "text_lines"), "word_count", output
    )
    return parse_number_report(
        store.read(reports.REPORT), reports.WORD_LAYOUT, "bigint"
    )


WORD_COUNT_REPORT_SQL = WORD_COUNT_SQL


def republish_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish word counts twice to one path, without and then with the latest day, reading each back as plain text."""
    lines = read_table(spark, tables, "text_lines")
    output_path = output or new_scratch_path(spark, "report")
    earlier_lines, _ = split_latest_days(lines, "received_at", days=1)

    def publish_and_read(run_no: int, input_lines: DataFrame, shards: int) -> DataFrame:
        export_and_run_report(input_lines, "word_count", output_path, shards=shards)
        report_lines = (
            spark.read.schema(LINE_SCHEMA)
            .text(output_path)
            .select("line", "_metadata.file_name")
        )
        word_counts = parse_number_report(report_lines, reports.WORD_LAYOUT, "bigint")
        return materialize(
            word_counts.select(lit(run_no).alias("run_no"), "word", "n", "file_name")
        )

    return publish_and_read(1, earlier_lines, shards=4).union(
        publish_and_read(2, lines, shards=2)
    )


def word_count_merged_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge word counts stored per source and day, and count the batches that contain each word."""
    store = export_and_run_report(
        read_table(spark, tables, "text_lines"), "word_count_merged", output, "source"
    )
    return store.read(reports.WORD_COUNTS)


WORD_COUNT_MERGED_REPORT_SQL = f"""WITH {WORDS}
SELECT word, count(*) AS n, count(DISTINCT (source, received_day)) AS n_batches FROM words GROUP BY word"""


def host_mean_bytes_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the report of mean response size per client host and read it back."""
    store = export_and_run_report(
        read_table(spark, tables, "access_log"), "host_mean_bytes", output
    )
    return parse_number_report(
        store.read(reports.REPORT), reports.HOST_LAYOUT, "double"
    )


HOST_MEAN_BYTES_REPORT_SQL = AVG_BYTES_BY_HOST_SQL


def host_mean_bytes_merged_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the mean response size per client host by merging partial sums and counts stored per site and day."""
    store = export_and_run_report(
        read_table(spark, tables, "access_log"),
        "host_mean_bytes_merged",
        output,
        "site",
    )
    return store.read(reports.HOST_MEANS)


HOST_MEAN_BYTES_MERGED_REPORT_SQL = f"""WITH {LOG}
SELECT host, CAST(sum(bytes) AS BIGINT) AS total, count(*) AS n,
       count(DISTINCT (site, received_day)) AS n_batches, total / n AS avg_bytes
FROM responses GROUP BY host"""


def relative_freq_pairs_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each item pair's report key and the relative frequency of ``v`` among items following ``u``."""
    store = export_and_run_report(
        read_table(spark, tables, "purchase_sequences"), "relative_freq_pairs", output
    )
    formatted = format_report(store.read(reports.PAIR_FREQUENCIES), reports.PAIR_LAYOUT)
    return formatted.selectExpr("u", "v", "key as report_key", "rel_freq")


RELATIVE_FREQ_PAIRS_REPORT_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT u, v, '(' || u || ':' || v || ')' AS report_key, rel_freq FROM shares"""


def relative_freq_stripes_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Explode the report's relative frequency stripes. An empty stripe yields one row with a null follower."""
    store = export_and_run_report(
        read_table(spark, tables, "purchase_sequences"), "relative_freq_stripes", output
    )
    stripes_df = store.read(reports.STRIPES).withColumn(
        "stripe_size", size("shares").cast("bigint")
    )
    return stripes_df.select(
        "u", explode_outer("shares").alias("v", "rel_freq"), "stripe_size"
    )


RELATIVE_FREQ_STRIPES_REPORT_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT u, v, rel_freq, count(v) OVER (PARTITION BY u) AS stripe_size
FROM (SELECT DISTINCT item AS u FROM items WHERE pos < length - 1) LEFT JOIN shares USING (u)"""


def relative_freq_hybrid_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate pair counts into relative frequency stripes and explode them into numbered entries."""
    store = export_and_run_report(
        read_table(spark, tables, "purchase_sequences"), "relative_freq_hybrid", output
    )
    entries = arrays_zip(
        map_keys("stripe").alias("v"),
        expr("sequence(1L, size(stripe))").alias("entry_no"),
        map_values("stripe").alias("n"),
        map_values("shares").alias("rel_freq"),
    )
    return store.read(reports.STRIPES).select("u", inline(entries))


RELATIVE_FREQ_HYBRID_REPORT_SQL = f"""WITH {ITEMS}, {FOLLOWERS}
SELECT u, v, row_number() OVER (PARTITION BY u ORDER BY v) AS entry_no, n, rel_freq FROM shares"""


def mutual_friends_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the mutual friend count and formatted report line for each listed pair of people."""
    store = export_and_run_report(
        read_table(spark, tables, "friend_lists"), "mutual_friends", output
    )
    formatted = with_report_line(
        store.read(reports.MUTUAL_FRIENDS), reports.FRIEND_LAYOUT
    )
    return formatted.selectExpr(
        "a", "b", "bigint(size(mutual)) as n_mutual", "line as report_line"
    )


MUTUAL_FRIENDS_REPORT_SQL = f"""WITH {MUTUAL}
SELECT a, b, len(names) AS n_mutual,
       '(' || a || ', ' || b || ')' || chr(9)
           || if(n_mutual = 0, '[ ]', '[ ' || array_to_string(names, ', ') || ' ]') AS report_line
FROM mutual"""
