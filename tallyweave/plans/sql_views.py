"""Common table expressions (CTEs) shared by the SQL definitions of several queries."""

WORDS = r"""
words AS (
    SELECT line_id, file_id, source, received_at, CAST(timezone('UTC', received_at) AS DATE) AS received_day,
           unnest(list) AS word, generate_subscripts(list, 1) - 1 AS pos
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS list FROM text_lines))"""

LOG = r"""
log_fields AS (SELECT *, regexp_extract_all(line, '[^ ]+') AS f FROM access_log),
log AS (
    SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS received_day, f[1] AS host,
           CASE WHEN regexp_full_match(f[-1], '[+-]?[0-9]+') THEN TRY_CAST(f[-1] AS INTEGER) END AS bytes,
           CASE WHEN regexp_full_match(f[4], '\[\d\d/[A-Z][a-z][a-z]/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND regexp_full_match(f[5], '[+-]\d\d[0-5]\d\]') AND f[5][2:5] <= '1800'
                THEN timezone('UTC', try_strptime(f[4] || f[5], '[%d/%b/%Y:%H:%M:%S%z]')) END AS requested_at
    FROM log_fields),
responses AS (SELECT * FROM log WHERE bytes IS NOT NULL),
timed_once AS (SELECT DISTINCT * FROM log WHERE requested_at IS NOT NULL)"""

# Requires a preceding CTE: visited(host, requested_at, line_id).
VISITS = """
gaps AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY host ORDER BY requested_at, line_id) AS gap
    FROM visited),
visits AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECONDS) OVER in_order AS visit_no,
           row_number() OVER in_order AS pos
    FROM gaps WINDOW in_order AS (PARTITION BY host ORDER BY requested_at, line_id))"""

VIEWED_PAGES = f"""{LOG},
visited AS (SELECT * FROM timed_once WHERE f[7] LIKE '/%'), {VISITS},
items AS (SELECT host || ' ' || visit_no AS seq, pos, split_part(f[7], '?', 1) AS item FROM visits)"""

ITEMS = """
items AS (
    SELECT line_id AS seq, CAST(timezone('UTC', received_at) AS DATE) AS received_day, len(list) AS length,
           unnest(list) AS item, generate_subscripts(list, 1) - 1 AS pos
    FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS list FROM purchase_sequences))"""

PURCHASED_ITEMS = r"""
items AS (
    SELECT customer_id AS seq, item, bought_at,
           row_number() OVER (PARTITION BY customer_id ORDER BY bought_at, event_id, item) AS pos
    FROM (SELECT DISTINCT event_id, customer_id, item, bought_at FROM purchase_events
          WHERE customer_id IS NOT NULL AND bought_at IS NOT NULL AND regexp_full_match(item, '[^ \n\r]+')))"""

# Requires a preceding CTE: items(seq, pos, item).
FOLLOWERS = """
occurrences AS (
    SELECT *, lead(pos, 1, 2147483647) OVER (PARTITION BY seq, item ORDER BY pos) AS next_pos FROM items),
neighbors AS (
    SELECT o.* EXCLUDE (item), o.item AS u, i.pos AS v_pos, i.item AS v
    FROM occurrences o JOIN items i ON i.seq = o.seq AND i.pos > o.pos AND i.pos < o.next_pos),
shares AS (
    SELECT u, v, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY u) AS rel_freq,
           row_number() OVER (PARTITION BY u ORDER BY count(*) DESC, v) AS place
    FROM neighbors GROUP BY u, v)"""

LISTS = """
lists AS (
    SELECT line_id, received_at, names[1] AS person, names[2:] AS friends
    FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS names FROM friend_lists) WHERE len(names) > 0),
entries AS (
    SELECT *, least(person, friend) AS a, greatest(person, friend) AS b
    FROM (SELECT line_id, person, len(friends) AS list_size, unnest(friends) AS friend,
                 generate_subscripts(friends, 1) - 1 AS pos FROM lists))"""

MUTUAL = f"""{LISTS},
namings AS (SELECT DISTINCT a, b, line_id FROM entries),
votes AS (
    SELECT n.a, n.b, friend, count(DISTINCT line_id) AS n_lines
    FROM namings n JOIN entries USING (line_id) GROUP BY ALL),
mutual AS (
    SELECT a, b, n_lines, coalesce(list(friend ORDER BY friend) FILTER (friend IS NOT NULL), []) AS names
    FROM (SELECT a, b, count(*) AS n_lines FROM namings GROUP BY a, b) LEFT JOIN votes USING (a, b, n_lines)
    GROUP BY ALL)"""

GRAPH = f"""{LISTS},
edges AS (SELECT DISTINCT a, b FROM entries WHERE a <> b),
arcs AS (SELECT a AS person, b AS friend FROM edges UNION ALL SELECT b, a FROM edges),
people AS (
    SELECT person, count(friend) AS n_friends
    FROM (SELECT person FROM lists UNION SELECT friend FROM entries) LEFT JOIN arcs USING (person) GROUP BY person),
wedges AS (
    SELECT x.person AS a, y.person AS b, friend AS middle
    FROM arcs x JOIN arcs y USING (friend) WHERE x.person <> y.person)"""
