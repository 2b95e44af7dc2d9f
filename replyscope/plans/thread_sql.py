"""Reference SQL (DuckDB dialect) stating what the thread jobs return.

Each constant is one self-contained query over the stored tables registered as
views under their own names. The tests run them next to the Spark jobs and
compare the rows. The walk up the reply chains is a recursive CTE here; the Spark
jobs use doubling joins instead.
"""

from __future__ import annotations

# Creation time from the API, database or report format (first match wins).
_CREATED_TS = """coalesce(
    CASE WHEN substr(trim({c}), 1, 3) IN ('Mon','Tue','Wed','Thu','Fri','Sat','Sun')
         THEN try_strptime(trim({c}), '%a %b %d %H:%M:%S +0000 %Y') END,
    try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S'),
    try_strptime(trim({c}), '%m/%d/%Y %I:%M:%S %p'))"""

_STORE_CTE = """
copies AS (
    SELECT DISTINCT id, seq, "user".id AS user_id, created_at, text, lang, favorited, favorite_count,
           retweeted, retweet_count, possibly_sensitive, in_reply_to_status_id, in_reply_to_user_id
    FROM thread_messages),
first_copy AS (SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
last_copy AS (SELECT * FROM copies QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
copy_counts AS (SELECT id, count(*) AS copies FROM copies GROUP BY id),
store AS (
    SELECT f.id, f.user_id, CAST({created} AS TIMESTAMP) AS created_ts, l.text,
           f.in_reply_to_status_id, f.in_reply_to_user_id, f.lang,
           l.favorited, l.favorite_count, l.retweeted, l.retweet_count, l.possibly_sensitive,
           n.copies
    FROM first_copy f JOIN last_copy l USING (id) JOIN copy_counts n USING (id))
""".replace("{created}", _CREATED_TS.format(c="f.created_at"))

_ROLES_CTE = """
brand_ids AS (SELECT DISTINCT account_id FROM brand_accounts WHERE channel = 'thread'),
roles AS (
    SELECT s.id, s.user_id,
        CASE WHEN s.user_id IS NULL OR s.user_id NOT IN (SELECT account_id FROM brand_ids) THEN 'customer'
             WHEN EXISTS (SELECT 1 FROM marker_rules r WHERE r.channel = 'thread' AND r.use = 'is_support'
                          AND contains(lower(s.text), lower(r.pattern))) THEN 'support'
             WHEN s.in_reply_to_status_id IS NOT NULL THEN 'reply'
             ELSE 'broadcast' END AS role
    FROM store s)
"""

_EXPORT_CTE = """
export_seeds AS (
    SELECT row_no AS seed_ord,
        CASE WHEN regexp_full_match(split_part(article_url, '/', -1), '[0-9]+')
             THEN TRY_CAST(split_part(article_url, '/', -1) AS BIGINT) END AS message_id,
        coalesce(author IN (SELECT screen_name FROM brand_accounts WHERE channel = 'thread'), false) AS is_seed,
        author, content
    FROM listening_export),
seeds AS (
    SELECT message_id AS seed_id, min(seed_ord) AS seed_ord FROM export_seeds
    WHERE is_seed AND message_id IN (SELECT id FROM store) GROUP BY message_id)
"""

_CHAINS_CTE = """
walk(seed_id, hop, id, parent) AS (
    SELECT s.seed_id, 0, m.id, m.in_reply_to_status_id FROM seeds s JOIN store m ON m.id = s.seed_id
    UNION ALL
    SELECT w.seed_id, w.hop + 1, m.id, m.in_reply_to_status_id FROM walk w JOIN store m ON m.id = w.parent),
chain_tops AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY seed_id ORDER BY hop DESC) = 1),
chain_ends AS (
    SELECT seed_id,
        CASE WHEN parent IS NULL THEN 'root'
             WHEN parent IN (SELECT id FROM tombstones) THEN 'dead'
             ELSE 'missing' END AS chain_end
    FROM chain_tops),
chains AS (SELECT w.seed_id, w.hop, w.id, e.chain_end FROM walk w JOIN chain_ends e USING (seed_id))
"""

_THREAD_ROLES_CTE = """
chain_roles AS (
    SELECT c.seed_id, c.hop, c.id, c.chain_end, r.role, r.role <> 'customer' AS is_brand,
           lead(r.role) OVER (PARTITION BY c.seed_id ORDER BY c.hop) AS parent_role,
           lead(c.id) OVER (PARTITION BY c.seed_id ORDER BY c.hop) AS parent_id
    FROM chains c JOIN roles r USING (id)),
thread_roles AS (
    SELECT seed_id,
        max_by(CASE WHEN is_brand AND parent_role = 'customer' THEN parent_id END,
               CASE WHEN is_brand AND parent_role = 'customer' THEN hop END) AS anchor_id,
        max_by(CASE WHEN role IN ('support', 'reply') THEN id END,
               CASE WHEN role IN ('support', 'reply') THEN hop END) AS touch_id,
        max_by(CASE WHEN role = 'support' THEN id END, CASE WHEN role = 'support' THEN hop END) AS support_id,
        any_value(chain_end) AS chain_end,
        max_by(CASE WHEN role = 'customer' THEN id END, CASE WHEN role = 'customer' THEN hop END) AS far_customer
    FROM chain_roles GROUP BY seed_id),
kept AS (
    SELECT t.*, s.seed_ord FROM thread_roles t JOIN seeds s USING (seed_id)
    WHERE t.anchor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.anchor_id ORDER BY s.seed_ord) = 1)
"""


def _flag(use: str, text: str) -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM marker_rules r WHERE r.channel = 'thread' AND r.use = '{use}' "
        f"AND contains(lower({text}), lower(r.pattern))) THEN 'Y' ELSE 'N' END AS {use}"
    )


def _report(pairs: str) -> str:
    """The 12-column report over a CTE ``{pairs}(post_key, reply_id)``."""
    return f"""
SELECT CAST(p.id AS VARCHAR) AS post_id,
       'http://chirp.example.com/' || CAST(p.user_id AS VARCHAR) || '/status/' || CAST(p.id AS VARCHAR) AS post_url,
       p.created_ts AS post_ts, p.text AS post_text, CAST(p.created_ts AS DATE) AS post_day,
       r.created_ts AS reply_ts, r.text AS reply_text,
       CAST(printf('%.1f', (epoch(r.created_ts) - epoch(p.created_ts)) / 3600.0) AS DOUBLE) AS gos,
       {_flag('agent_a', 'r.text')}, {_flag('agent_b', 'r.text')},
       {_flag('escalated', 'r.text')}, {_flag('care_team', 'r.text')}
FROM {pairs} x JOIN store p ON p.id = x.post_key JOIN store r ON r.id = x.reply_id
"""


def _with(*ctes: str, recursive: bool = False) -> str:
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",".join(c.strip() for c in ctes)


_BASE = (_STORE_CTE, _ROLES_CTE, _EXPORT_CTE)
_WALK = _BASE + (_CHAINS_CTE, _THREAD_ROLES_CTE)

MESSAGE_STORE_SQL = _with(_STORE_CTE) + "\nSELECT * FROM store"

CUSTOMER_MESSAGE_TIMES_SQL = _with(_STORE_CTE, _ROLES_CTE) + (
    "\nSELECT s.id, s.created_ts FROM store s JOIN roles r ON r.id = s.id WHERE r.role = 'customer'"
)

MESSAGE_ROLES_SQL = _with(_STORE_CTE, _ROLES_CTE) + "\nSELECT id, user_id, role, role <> 'customer' AS is_brand FROM roles"

EXPORT_SEEDS_SQL = _with(_STORE_CTE, _EXPORT_CTE) + "\nSELECT * FROM export_seeds"

REPLY_CHAINS_SQL = _with(*_BASE, _CHAINS_CTE, recursive=True) + "\nSELECT seed_id, CAST(hop AS INTEGER) AS hop, id, chain_end FROM chains"

THREAD_ROLES_SQL = _with(*_WALK, recursive=True) + "\nSELECT seed_id, anchor_id, touch_id, support_id, chain_end FROM thread_roles"

THREAD_FIRST_TOUCH_SQL = _with(
    *_WALK, "touch_pairs AS (SELECT anchor_id AS post_key, touch_id AS reply_id FROM kept WHERE touch_id IS NOT NULL)",
    recursive=True,
) + _report("touch_pairs")

THREAD_FIRST_SUPPORT_SQL = _with(
    *_WALK,
    "support_pairs AS (SELECT anchor_id AS post_key, support_id AS reply_id FROM kept "
    "WHERE touch_id IS NOT NULL AND support_id IS NOT NULL)",
    recursive=True,
) + _report("support_pairs")

THREAD_FIRST_TOUCH_CLEAN_SQL = _with(
    *_WALK,
    "touch_pairs AS (SELECT anchor_id AS post_key, touch_id AS reply_id FROM kept "
    "WHERE touch_id IS NOT NULL AND chain_end = 'root')",
    recursive=True,
) + "SELECT * FROM (" + _report("touch_pairs") + ") WHERE gos IS NULL OR gos >= 0"

THREAD_FIRST_TOUCH_EARLIEST_ANCHOR_SQL = _with(
    *_WALK,
    """far_kept AS (
        SELECT t.far_customer AS post_key, t.touch_id AS reply_id FROM thread_roles t JOIN seeds s USING (seed_id)
        WHERE t.anchor_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY t.far_customer ORDER BY s.seed_ord) = 1)""",
    "far_pairs AS (SELECT * FROM far_kept WHERE reply_id IS NOT NULL)",
    recursive=True,
) + _report("far_pairs")

THREAD_FIRST_TOUCH_FASTEST_SQL = _with(
    *_WALK,
    """fast_pairs AS (
        SELECT t.anchor_id AS post_key, t.touch_id AS reply_id
        FROM thread_roles t JOIN store m ON m.id = t.touch_id
        WHERE t.anchor_id IS NOT NULL AND t.touch_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY t.anchor_id
                                   ORDER BY m.created_ts IS NULL, m.created_ts, t.touch_id) = 1)""",
    recursive=True,
) + _report("fast_pairs")

THREAD_UNANSWERED_SQL = _with(*_BASE, _CHAINS_CTE, recursive=True) + """
SELECT CAST(s.id AS VARCHAR) AS post_id,
       'http://chirp.example.com/' || CAST(s.user_id AS VARCHAR) || '/status/' || CAST(s.id AS VARCHAR) AS post_url,
       s.created_ts AS post_ts, s.text AS post_text
FROM store s
WHERE s.id IN (SELECT message_id FROM export_seeds WHERE NOT is_seed AND message_id IS NOT NULL)
  AND s.id NOT IN (SELECT id FROM tombstones)
  AND s.id NOT IN (SELECT id FROM chains)
"""

THREAD_EXCHANGE_TIMES_SQL = _with(
    *_BASE,
    """exchange_pairs AS (
        SELECT p.id AS post_key, m.id AS reply_id
        FROM seeds s JOIN store m ON m.id = s.seed_id JOIN store p ON p.id = m.in_reply_to_status_id
        JOIN roles pr ON pr.id = p.id
        WHERE pr.role = 'customer'
        QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY m.created_ts IS NULL, m.created_ts, m.id) = 1)""",
) + _report("exchange_pairs")

CUSTOMER_RUN_HEADS_SQL = _with(*_BASE, _CHAINS_CTE, recursive=True) + """
SELECT seed_id, CAST(hop AS INTEGER) AS hop, id, is_run_head FROM (
    SELECT c.seed_id, c.hop, c.id, r.role,
           c.hop = 0 OR coalesce(lag(r.role) OVER (PARTITION BY c.seed_id ORDER BY c.hop) <> 'customer', false) AS is_run_head
    FROM chains c JOIN roles r USING (id))
WHERE role = 'customer'
"""

CONVERSATION_ROOTS_SQL = _with(
    _STORE_CTE,
    """up(id, hop, cur, parent) AS (
        SELECT id, 0, id, in_reply_to_status_id FROM store
        UNION ALL
        SELECT u.id, u.hop + 1, m.id, m.in_reply_to_status_id FROM up u JOIN store m ON m.id = u.parent)""",
    recursive=True,
) + """
SELECT id, cur AS top_id, CAST(hop AS INTEGER) AS depth,
       CASE WHEN parent IS NULL THEN 'root' WHEN parent IN (SELECT id FROM tombstones) THEN 'dead' ELSE 'missing' END AS top_end
FROM up QUALIFY row_number() OVER (PARTITION BY id ORDER BY hop DESC) = 1
"""

LATE_ARRIVALS_SQL = """
WITH first_copy AS (
    SELECT id, seq, in_reply_to_status_id AS parent_id FROM thread_messages
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT c.id, c.parent_id, c.seq, p.seq AS parent_seq
FROM first_copy c JOIN first_copy p ON p.id = c.parent_id
WHERE c.seq < p.seq
"""

BRAND_REPLY_MIX_SQL = _with(_STORE_CTE, _ROLES_CTE) + """
SELECT user_id, count(*) AS n_messages, count(*) FILTER (WHERE role = 'support') AS n_support,
       count(*) FILTER (WHERE role = 'reply') AS n_reply, count(*) FILTER (WHERE role = 'broadcast') AS n_broadcast
FROM roles WHERE role <> 'customer' GROUP BY user_id
"""

FETCH_WORKLIST_SQL = _with(_STORE_CTE, _EXPORT_CTE) + """
, ids AS (SELECT message_id AS id FROM export_seeds WHERE message_id IS NOT NULL
          UNION SELECT in_reply_to_status_id FROM store WHERE in_reply_to_status_id IS NOT NULL)
SELECT id, CASE WHEN id IN (SELECT id FROM store) THEN 'stored'
                WHEN id IN (SELECT id FROM tombstones) THEN 'dead' ELSE 'missing' END AS status
FROM ids
"""

FETCH_TRIAGE_SQL = """
SELECT id, seq AS last_seq, error_code,
       CASE WHEN error_code IS NULL THEN 'store'
            WHEN error_code IN (88, 130) THEN 'retry'
            WHEN error_code IN (34, 144, 179, 63) THEN 'tombstone'
            ELSE 'unknown' END AS action
FROM fetch_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

SERIAL_DATES_SQL = _with(_STORE_CTE) + """
SELECT id, CAST(date_diff('day', DATE '1899-12-30', CAST(created_ts AS DATE))
       + (epoch(created_ts) - epoch(date_trunc('day', created_ts))) / 86400.0 AS DOUBLE) AS serial
FROM store
"""

LIVE_MESSAGES_SQL = _with(_STORE_CTE) + """
SELECT id, user_id, created_ts FROM store WHERE id NOT IN (SELECT id FROM tombstones)
"""

LOAD_SUMMARY_SQL = _with(_STORE_CTE, _EXPORT_CTE) + """
SELECT 'brand_export' AS source, count(*) AS n FROM export_seeds WHERE is_seed AND message_id IS NOT NULL
UNION ALL SELECT 'customer_export', count(*) FROM export_seeds WHERE NOT is_seed AND message_id IS NOT NULL
UNION ALL SELECT 'archive', count(DISTINCT id) FROM thread_messages
"""

ARCHIVE_FIRST_SEEN_SQL = """
SELECT id, seq, fetched_at, favorite_count, retweet_count, text FROM thread_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""

MESSAGE_PERMALINKS_SQL = _with(_STORE_CTE) + """
SELECT id, 'http://chirp.example.com/' || CAST(user_id AS VARCHAR) || '/status/' || CAST(id AS VARCHAR) AS url FROM store
"""

REPORT_DATES_SQL = _with(_STORE_CTE) + """
SELECT id, strftime(created_ts, '%m/%d/%Y %I:%M:%S %p') AS report_text,
       strftime(created_ts, '%a %b %d %H:%M:%S +0000 %Y') AS api_text,
       strftime(created_ts, '%Y-%m-%d %H:%M:%S') AS db_text, CAST(created_ts AS DATE) AS day
FROM store
"""

TIMESTAMP_NORMALIZE_SQL = """
WITH copies AS (SELECT DISTINCT seq, id, created_at FROM thread_messages),
parsed AS (
    SELECT seq, id,
        CASE WHEN substr(trim(created_at), 1, 3) IN ('Mon','Tue','Wed','Thu','Fri','Sat','Sun')
             THEN try_strptime(trim(created_at), '%a %b %d %H:%M:%S +0000 %Y') END AS api,
        try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') AS db,
        try_strptime(trim(created_at), '%m/%d/%Y %I:%M:%S %p') AS rep
    FROM copies)
SELECT seq, id, CAST(coalesce(api, db, rep) AS TIMESTAMP) AS created_ts,
       CASE WHEN api IS NOT NULL THEN 'api' WHEN db IS NOT NULL THEN 'database'
            WHEN rep IS NOT NULL THEN 'report' END AS created_format
FROM parsed
"""

REPLY_TAGS_SQL = _with(_STORE_CTE, _ROLES_CTE) + """
SELECT s.id,
""" + ",\n".join(
    f"""  EXISTS (SELECT 1 FROM marker_rules r WHERE r.channel = 'thread' AND r.use = '{u}'
                  AND contains(lower(s.text), lower(r.pattern))) AS {u}"""
    for u in ("is_support", "agent_a", "agent_b", "escalated", "care_team")
) + """
FROM store s JOIN roles r USING (id) WHERE r.role <> 'customer'
"""

EXPORT_LOOKUP_SQL = _with(_STORE_CTE, _EXPORT_CTE) + """
SELECT id, user_id, created_ts, text FROM store
WHERE id IN (SELECT message_id FROM export_seeds WHERE message_id IS NOT NULL)
"""

HYDRATED_MESSAGES_SQL = _with(_STORE_CTE) + """
SELECT s.id, s.created_ts, s.text, a.id AS author_id, a.screen_name AS author_screen_name,
       a.name AS author_name, a.followers_count AS author_followers_count
FROM store s JOIN accounts a ON a.id = s.user_id
"""

CONVERSATION_SIZES_SQL = _with(
    _STORE_CTE, _ROLES_CTE,
    """up(id, hop, cur, parent) AS (
        SELECT id, 0, id, in_reply_to_status_id FROM store
        UNION ALL
        SELECT u.id, u.hop + 1, m.id, m.in_reply_to_status_id FROM up u JOIN store m ON m.id = u.parent)""",
    """roots AS (SELECT id, cur AS top_id, hop AS depth FROM up
                 QUALIFY row_number() OVER (PARTITION BY id ORDER BY hop DESC) = 1)""",
    recursive=True,
) + """
SELECT r.top_id, count(*) AS n_messages, count(*) FILTER (WHERE x.role <> 'customer') AS n_brand,
       CAST(max(r.depth) AS INTEGER) AS max_depth, min(s.created_ts) AS first_ts, max(s.created_ts) AS last_ts
FROM roots r JOIN store s USING (id) JOIN roles x USING (id)
GROUP BY r.top_id
"""

ACCOUNT_STORE_SQL = """
WITH snaps AS (
    SELECT "user".*, seq FROM thread_messages WHERE "user".id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY "user".id ORDER BY seq DESC) = 1),
latest AS (
    SELECT id, name,
        CASE WHEN substr(trim(created_at), 1, 3) IN ('Mon','Tue','Wed','Thu','Fri','Sat','Sun')
             THEN try_strptime(trim(created_at), '%a %b %d %H:%M:%S +0000 %Y') END AS created_at,
        screen_name, url, description, statuses_count, favourites_count, followers_count, friends_count,
        listed_count, location, time_zone, lang, protected, verified, geo_enabled
    FROM snaps)
SELECT * FROM latest
UNION ALL
SELECT id, name, CAST(created_at AS TIMESTAMP), screen_name, url, description, statuses_count, favourites_count,
       followers_count, friends_count, listed_count, location, time_zone, lang, protected, verified, geo_enabled
FROM accounts WHERE id NOT IN (SELECT id FROM latest)
"""

REPLY_SUGGESTIONS_SQL = f"""
WITH unanswered AS ({THREAD_UNANSWERED_SQL}), answered AS ({THREAD_FIRST_TOUCH_SQL}),
open_words AS (
    SELECT DISTINCT post_id, unnest(regexp_split_to_array(lower(post_text), '[ \\t\\r\\n]+')) AS word FROM unanswered),
known_words AS (
    SELECT DISTINCT post_id, unnest(regexp_split_to_array(lower(post_text), '[ \\t\\r\\n]+')) AS word FROM answered),
o AS (SELECT *, count(*) OVER (PARTITION BY post_id) AS n FROM open_words WHERE word <> '' AND word NOT LIKE '@%'),
k AS (SELECT *, count(*) OVER (PARTITION BY post_id) AS n FROM known_words WHERE word <> '' AND word NOT LIKE '@%'),
pairs AS (
    SELECT o.post_id, k.post_id AS match_id, count(*) / (any_value(o.n) + any_value(k.n) - count(*)) AS similarity
    FROM o JOIN k USING (word) GROUP BY ALL)
SELECT p.post_id, p.match_id, p.similarity, a.reply_text
FROM pairs p JOIN answered a ON a.post_id = p.match_id
WHERE p.similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY p.post_id ORDER BY p.similarity DESC, CAST(p.match_id AS BIGINT)) = 1
"""

FETCH_SCHEDULE_SQL = _with(*_BASE, _CHAINS_CTE, recursive=True) + """
, ids AS (SELECT message_id AS id FROM export_seeds WHERE message_id IS NOT NULL
          UNION SELECT in_reply_to_status_id FROM store WHERE in_reply_to_status_id IS NOT NULL),
last_attempt AS (SELECT id, error_code FROM fetch_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
gone AS (SELECT id FROM tombstones WHERE id IS NOT NULL
         UNION SELECT id FROM last_attempt WHERE id IS NOT NULL AND error_code IN (34, 144, 179, 63)),
missing AS (SELECT id FROM ids WHERE id NOT IN (SELECT id FROM store WHERE id IS NOT NULL) AND id NOT IN (SELECT id FROM gone)),
held AS (SELECT parent AS id, seed_id FROM chain_tops WHERE parent IS NOT NULL
         UNION SELECT message_id, message_id FROM export_seeds WHERE is_seed AND message_id IS NOT NULL),
counted AS (SELECT m.id, count(DISTINCT h.seed_id) AS n_seeds FROM missing m LEFT JOIN held h USING (id) GROUP BY m.id),
placed AS (SELECT *, row_number() OVER (ORDER BY n_seeds DESC, id) AS place FROM counted)
SELECT id, n_seeds, place, TIMESTAMP '2024-04-01' + INTERVAL 15 MINUTE * ((place - 1) // 180) AS fetch_at FROM placed
"""

DEAD_CONTENT_PURGE_SQL = """
WITH last_attempt AS (SELECT id, error_code FROM fetch_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
dead AS (SELECT id FROM tombstones UNION SELECT id FROM last_attempt WHERE error_code IN (34, 144, 179, 63)),
lines AS (
    SELECT line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                          AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
                    THEN TRY_CAST(json_extract_string(line, '$.id') AS BIGINT) END AS id
    FROM archive_lines),
records AS (
    SELECT 'thread_messages' AS source, seq AS record_no, id FROM thread_messages
    UNION ALL SELECT 'archive_lines', line_no, id FROM lines
    UNION ALL SELECT 'listening_export', row_no, TRY_CAST(regexp_extract(article_url, '/status/([0-9]+)', 1) AS BIGINT)
    FROM listening_export)
SELECT source, record_no, id, count(*) AS n_rows FROM records WHERE id IN (SELECT id FROM dead) GROUP BY ALL
"""
