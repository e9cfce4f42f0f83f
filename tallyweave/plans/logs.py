"""Queries over ``access_log``. Redelivered lines are not deduplicated unless a query says otherwise."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.jobs import log_loads
from tallyweave.operators import access_log, hosts, incidents, visits
from tallyweave.operators.followers import relative_frequencies
from tallyweave.plans.feeds import split_into_daily_loads
from tallyweave.plans.inputs import read_responses
from tallyweave.plans.sql_views import FOLLOWERS, LOG, VIEWED_PAGES, VISITS
from tallyweave.sources.store import open_store
from tallyweave.sources.tables import read_table


def _read_access_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "access_log")


def parse_access_log(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the host and response size from each line that ends in a valid size."""
    return read_responses(spark, tables).select("line_id", "host", "bytes")


PARSE_ACCESS_LOG_SQL = f"WITH {LOG} SELECT line_id, host, bytes FROM responses"


def rejected_log_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return lines that do not end in a valid response size, along with their raw last field."""
    rejected = access_log.rejected_log_lines(_read_access_log(spark, tables))
    return open_store(spark, output).publish(log_loads.REJECTED_LINES, rejected)


REJECTED_LOG_LINES_SQL = (
    f"WITH {LOG} SELECT line_id, line, f[-1] AS raw FROM log WHERE bytes IS NULL"
)


def rejected_line_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines excluded from the mean by site and rejection reason, with their share of the site's lines."""
    return access_log.rejection_reasons(_read_access_log(spark, tables))


REJECTED_LINE_REASONS_SQL = f"""WITH {LOG}
SELECT site,
       CASE WHEN f[-1] IS NULL THEN 'blank line'
            WHEN f[-1] = '-' THEN 'no body'
            WHEN regexp_full_match(f[-1], '[+-]?[0-9]+') THEN 'size beyond 32 bits'
            WHEN len(f) > 10 THEN 'more than ten fields'
            ELSE 'not a whole number' END AS reason,
       count(*) AS n, n / max(site_lines) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY site) AS site_lines FROM log) WHERE bytes IS NULL GROUP BY site, reason"""


def avg_bytes_by_host(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean response size per client host."""
    return hosts.avg_bytes_by_host(read_responses(spark, tables))


AVG_BYTES_BY_HOST_SQL = f"WITH {LOG} SELECT host, sum(bytes) / count(*) AS avg_bytes FROM responses GROUP BY host"


def load_requests(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load and return the table of typed, deduplicated requests. Malformed lines go to a quarantine table."""
    store = open_store(spark, output)
    log_loads.load_requests(store, _read_access_log(spark, tables))
    return store.read(log_loads.REQUESTS).drop("request_day")


LOAD_REQUESTS_SQL = f"""WITH {LOG}
SELECT line_id, site, host, requested_at, f[6][2:] AS http_method, split_part(f[7], '?', 1) AS path,
       CAST(f[9] AS INTEGER) AS status,
       CASE WHEN regexp_full_match(f[10], '[0-9]{{1,18}}') THEN CAST(f[10] AS BIGINT) END AS size_bytes
FROM timed_once
WHERE len(f) >= 10 AND f[6] LIKE '"%' AND f[8] LIKE '%"' AND regexp_full_match(f[9], '[0-9]{{3}}')"""


def top_hosts_by_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 100 client hosts by response bytes, with each host's share of the total."""
    return hosts.get_top_hosts(read_responses(spark, tables), 100)


TOP_HOSTS_BY_BYTES_SQL = f"""WITH {LOG},
states AS (SELECT host, CAST(sum(bytes) AS BIGINT) AS total, count(*) AS n FROM responses GROUP BY host)
SELECT row_number() OVER (ORDER BY total DESC, host) AS place, *, total / n AS avg_bytes,
       total / nullif(sum(total) OVER (), 0) AS share
FROM states QUALIFY place <= 100"""


def host_size_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute response size statistics per host: min, max, mean, standard deviation, and exact p50 and p95."""
    return hosts.compute_size_profile(read_responses(spark, tables))


HOST_SIZE_PROFILE_SQL = f"""WITH {LOG}
SELECT host, count(*) AS n, min(bytes) AS min_bytes, max(bytes) AS max_bytes, sum(bytes) / n AS avg_bytes,
       stddev_pop(bytes) AS stddev_bytes,
       list(bytes ORDER BY bytes)[(50 * n + 99) // 100] AS p50_bytes,
       list(bytes ORDER BY bytes)[(95 * n + 99) // 100] AS p95_bytes
FROM responses GROUP BY host"""


def oversized_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Return distinct responses larger than ten times their host's mean response size."""
    return hosts.find_oversized_responses(read_responses(spark, tables), 10)


OVERSIZED_RESPONSES_SQL = f"""WITH {LOG},
states AS (SELECT host, sum(bytes) AS total, count(*) AS n FROM responses GROUP BY host)
SELECT DISTINCT line_id, host, bytes, total / n AS avg_bytes
FROM responses JOIN states USING (host) WHERE total > 0 AND bytes * n > 10 * total"""


def host_trailing_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the daily and rolling seven-day mean response size per host and request day."""
    return hosts.compute_rolling_means(
        access_log.parse_timestamped_lines(read_responses(spark, tables))
    )


HOST_TRAILING_MEAN_SQL = f"""WITH {LOG},
daily AS (
    SELECT host, CAST(requested_at AS DATE) AS request_day, sum(bytes) AS total, count(*) AS n
    FROM responses WHERE requested_at IS NOT NULL GROUP BY ALL)
SELECT d.host, d.request_day, d.n, d.total / d.n AS avg_bytes,
       CAST(sum(w.n) AS BIGINT) AS n_7d, sum(w.total) / sum(w.n) AS avg_bytes_7d
FROM daily d JOIN daily w ON w.host = d.host AND w.request_day BETWEEN d.request_day - 6 AND d.request_day
GROUP BY ALL"""


def traffic_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate lines, rejects, hosts and mean response size by site and day, with subtotals and a grand total."""
    return hosts.compute_traffic_rollup(_read_access_log(spark, tables))


TRAFFIC_ROLLUP_SQL = f"""WITH {LOG}
SELECT ['site_day', 'site', 'day', 'all'][grouping(site, received_day) + 1] AS grain, site, received_day,
       count(*) AS n_lines, count(*) - count(bytes) AS n_rejected,
       count(DISTINCT host) FILTER (bytes IS NOT NULL) AS n_hosts,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total, sum(bytes) / count(bytes) AS avg_bytes
FROM log GROUP BY CUBE (site, received_day) HAVING count(*) > 0"""


def host_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize deduplicated requests by host, ending a session after more than 30 minutes of inactivity."""
    return visits.sessionize_by_host(_read_access_log(spark, tables))


HOST_SESSIONS_SQL = f"""WITH {LOG}, visited AS (SELECT * FROM timed_once), {VISITS}
SELECT host, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_lines,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total
FROM visits GROUP BY host, visit_no"""


def page_relative_freq(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the relative frequency of page ``v`` among pages after ``u`` in a session, using deduplicated lines."""
    return relative_frequencies(
        visits.count_page_pairs(
            visits.sessionize_page_views(_read_access_log(spark, tables))
        )
    )


PAGE_RELATIVE_FREQ_SQL = (
    f"WITH {VIEWED_PAGES}, {FOLLOWERS} SELECT u, v, n, rel_freq FROM shares"
)


def page_entries_and_exits(spark: SparkSession, tables: str) -> DataFrame:
    """Count session entries, exits and bounces per page."""
    return visits.count_entries_and_exits(
        visits.sessionize_page_views(_read_access_log(spark, tables))
    )


PAGE_ENTRIES_AND_EXITS_SQL = f"""WITH {VIEWED_PAGES},
ends AS (
    SELECT item AS page, pos = min(pos) OVER (PARTITION BY seq) AS is_entry,
           pos = max(pos) OVER (PARTITION BY seq) AS is_exit
    FROM items)
SELECT page, count(*) FILTER (is_entry) AS n_entries, count(*) FILTER (is_exit) AS n_exits,
       count(*) FILTER (is_entry AND is_exit) AS n_bounces
FROM ends WHERE is_entry OR is_exit GROUP BY page"""


def site_error_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Detect incidents per site: consecutive ten-minute windows with a 5xx error rate of at least 10%."""
    return incidents.detect_error_incidents(_read_access_log(spark, tables))


SITE_ERROR_INCIDENTS_SQL = f"""WITH {LOG},
slots AS (
    SELECT site, time_bucket(INTERVAL 10 MINUTES, requested_at) AS slot, count(*) AS n,
           list(host) FILTER (f[9] LIKE '5%') AS failed
    FROM timed_once WHERE regexp_full_match(f[9], '[0-9]{{3}}') GROUP BY site, slot HAVING 10 * len(failed) >= n),
runs AS (SELECT *, epoch(slot) - 600 * row_number() OVER (PARTITION BY site ORDER BY slot) AS run FROM slots)
SELECT site, min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTES AS ended_at, CAST(sum(n) AS BIGINT) AS n_lines,
       len(flatten(list(failed))) AS n_errors, len(list_distinct(flatten(list(failed)))) AS n_hosts
FROM runs GROUP BY site, run"""


def host_day_states_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert sums and counts per host and request day from deduplicated loads, and return them with the mean."""
    store = open_store(spark, output)
    for batch_df in split_into_daily_loads(_read_access_log(spark, tables)):
        log_loads.load_host_day_states(store, batch_df)
    return hosts.with_avg_bytes(store.read(log_loads.HOST_DAY_STATES))


HOST_DAY_STATES_UPSERT_SQL = f"""WITH {LOG}
SELECT host, CAST(requested_at AS DATE) AS request_day, CAST(sum(bytes) AS BIGINT) AS total, count(*) AS n,
       total / n AS avg_bytes
FROM timed_once WHERE bytes IS NOT NULL GROUP BY host, request_day"""
