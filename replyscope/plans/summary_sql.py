"""Reference SQL (DuckDB dialect) for the cross-channel summaries, with the default run time."""

from __future__ import annotations

from replyscope.plans import thread_sql, wall_sql

_THREAD_TOUCH = "thread_touch AS (" + thread_sql.THREAD_FIRST_TOUCH_SQL + ")"
_WALL_TOUCH = "wall_touch AS (" + wall_sql.WALL_FIRST_TOUCH_SQL + ")"

CHANNEL_FIRST_TOUCH_SQL = f"""
WITH {_THREAD_TOUCH}, {_WALL_TOUCH}
SELECT 'thread' AS channel, post_id, post_day, gos FROM thread_touch
UNION ALL SELECT 'wall', post_id, post_day, CAST(gos AS DOUBLE) FROM wall_touch
"""

DAILY_RESPONSE_SUMMARY_SQL = f"""
WITH t AS ({CHANNEL_FIRST_TOUCH_SQL})
SELECT channel, post_day, count(*) AS n, avg(gos) AS mean_gos, quantile_disc(gos, 0.5) AS median_gos,
       min(gos) AS min_gos, max(gos) AS max_gos
FROM t GROUP BY channel, post_day
"""

UNANSWERED_BACKLOG_DAILY_SQL = f"""
WITH t AS ({thread_sql.THREAD_UNANSWERED_SQL}), w AS ({wall_sql.WALL_UNANSWERED_SQL})
SELECT channel, day, count(*) AS n FROM (
    SELECT 'thread' AS channel, CAST(post_ts AS DATE) AS day FROM t
    UNION ALL SELECT 'wall', CAST(post_ts AS DATE) FROM w)
GROUP BY channel, day
"""


def _attribution(name: str, sql: str) -> str:
    flags = ("agent_a", "agent_b", "escalated", "care_team")
    parts = [
        f"SELECT '{name}' AS report, '{f}' AS flag, count(*) FILTER (WHERE {f} = 'Y') AS n_yes, count(*) AS n_rows FROM ({sql})"
        for f in flags
    ]
    return " UNION ALL ".join(parts)


AGENT_ATTRIBUTION_SQL = " UNION ALL ".join(
    [
        _attribution("thread_first_touch", thread_sql.THREAD_FIRST_TOUCH_SQL),
        _attribution("thread_first_support", thread_sql.THREAD_FIRST_SUPPORT_SQL),
        _attribution("wall_first_support", wall_sql.WALL_FIRST_SUPPORT_SQL),
    ]
)

WALL_DAILY_SUMMARY_SQL = f"""
WITH c AS ({wall_sql.WALL_CUSTOMER_POSTS_SQL}), f AS ({wall_sql.WALL_FIRST_TOUCH_SQL}),
     s AS ({wall_sql.WALL_FIRST_SUPPORT_SQL}), u AS ({wall_sql.WALL_UNANSWERED_SQL}),
     days AS (SELECT CAST(post_ts AS DATE) AS post_day, count(*) AS n_posts FROM c GROUP BY 1)
SELECT d.post_day, d.n_posts,
       (SELECT count(*) FROM f WHERE f.post_day = d.post_day) AS n_first_touch,
       (SELECT count(*) FROM s WHERE s.post_day = d.post_day) AS n_support,
       (SELECT count(*) FROM u WHERE CAST(u.post_ts AS DATE) = d.post_day) AS n_unanswered,
       (SELECT avg(gos) FROM f WHERE f.post_day = d.post_day) AS mean_gos
FROM days d
"""


def _load(channel: str, sql: str) -> str:
    flags = ("agent_a", "agent_b", "escalated", "care_team")
    return " UNION ALL ".join(
        f"SELECT '{channel}' AS channel, post_day, '{f}' AS flag, count(*) AS n_replies, avg(gos) AS mean_gos "
        f"FROM ({sql}) WHERE {f} = 'Y' GROUP BY post_day"
        for f in flags
    )


AGENT_DAILY_LOAD_SQL = _load("thread", thread_sql.THREAD_FIRST_TOUCH_SQL) + " UNION ALL " + _load(
    "wall", wall_sql.WALL_FIRST_SUPPORT_SQL
)

SERVICE_LEVEL_DAILY_SQL = f"""
WITH t AS ({CHANNEL_FIRST_TOUCH_SQL})
SELECT channel, post_day, count(*) AS n, count(gos) AS n_timed,
       count(*) FILTER (WHERE gos <= 1) AS within_1h, count(*) FILTER (WHERE gos <= 4) AS within_4h,
       count(*) FILTER (WHERE gos <= 24) AS within_24h,
       CASE WHEN count(gos) > 0 THEN (count(*) FILTER (WHERE gos <= 24)) / count(gos) END AS share_24h
FROM t GROUP BY channel, post_day
"""

HOURLY_LOAD_PROFILE_SQL = f"""
WITH tc AS ({thread_sql.CUSTOMER_MESSAGE_TIMES_SQL}), wc AS ({wall_sql.WALL_CUSTOMER_POSTS_SQL}),
     tt AS ({thread_sql.THREAD_FIRST_TOUCH_SQL}), wt AS ({wall_sql.WALL_FIRST_TOUCH_SQL}),
     rows AS (
        SELECT 'thread' AS channel, created_ts AS ts, 1 AS is_msg, 0 AS is_touch, CAST(NULL AS DOUBLE) AS gos FROM tc
        UNION ALL SELECT 'wall', post_ts, 1, 0, NULL FROM wc
        UNION ALL SELECT 'thread', post_ts, 0, 1, gos FROM tt
        UNION ALL SELECT 'wall', post_ts, 0, 1, CAST(gos AS DOUBLE) FROM wt)
SELECT channel, CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       sum(is_msg) AS n_messages, sum(is_touch) AS n_first_touch, avg(gos) AS mean_gos
FROM rows GROUP BY ALL
"""

# Brute force: a post is a repeat when an earlier post of the same customer and channel lies within 7 days.
REPEAT_CONTACTS_SQL = f"""
WITH store AS ({thread_sql.MESSAGE_STORE_SQL}), tt AS ({thread_sql.THREAD_FIRST_TOUCH_SQL}),
     wt AS ({wall_sql.WALL_FIRST_TOUCH_SQL}),
     raw AS (
        SELECT 'thread' AS channel, tt.post_id, CAST(s.user_id AS VARCHAR) AS customer, tt.post_ts
        FROM tt LEFT JOIN store s ON CAST(s.id AS VARCHAR) = tt.post_id
        UNION ALL
        SELECT 'wall', wt.post_id, p.from_user_id, wt.post_ts
        FROM wt LEFT JOIN wall_posts p ON p.post_id = wt.post_id),
     posts AS (SELECT channel, post_id, min(customer) AS customer, min(post_ts) AS post_ts FROM raw GROUP BY ALL),
     flagged AS (
        SELECT a.channel, a.post_id, a.customer, a.post_ts,
               a.customer IS NOT NULL AND a.post_ts IS NOT NULL AND EXISTS (
                   SELECT 1 FROM posts b
                   WHERE b.channel = a.channel AND b.customer = a.customer AND b.post_ts < a.post_ts
                     AND b.post_ts >= a.post_ts - INTERVAL 7 DAY) AS is_repeat
        FROM posts a),
     per_customer AS (
        SELECT channel, CAST(post_ts AS DATE) AS post_day,
               CASE WHEN post_ts IS NOT NULL THEN customer END AS customer,
               count(*) AS n, count(*) FILTER (WHERE is_repeat) AS n_repeat
        FROM flagged GROUP BY ALL)
SELECT channel, post_day, sum(n) AS n_contacts, count(customer) AS n_customers, sum(n_repeat) AS n_repeat,
       count(*) FILTER (WHERE n_repeat > 0) AS n_repeat_customers, sum(n_repeat) / sum(n) AS repeat_share
FROM per_customer GROUP BY channel, post_day
"""

_WAITING = f"""
tt AS ({thread_sql.THREAD_FIRST_TOUCH_SQL}), tu AS ({thread_sql.THREAD_UNANSWERED_SQL}),
wp AS ({wall_sql.WALL_CUSTOMER_POSTS_SQL}), wt AS ({wall_sql.WALL_FIRST_TOUCH_SQL}),
posts AS (
    SELECT 'thread' AS channel, post_ts, reply_ts FROM tt WHERE reply_ts IS NOT NULL
    UNION ALL SELECT 'thread', post_ts, NULL FROM tu
    UNION ALL SELECT 'wall', wp.post_ts, r.reply_ts
    FROM wp LEFT JOIN (SELECT DISTINCT post_id, reply_ts FROM wt) r USING (post_id))
"""

# Brute force: every post is held against every hour.
OPEN_QUEUE_HOURLY_SQL = f"""
WITH {_WAITING},
hours AS (
    SELECT channel, hour
    FROM (VALUES ('thread'), ('wall')) c(channel),
         (SELECT unnest(generate_series(TIMESTAMPTZ '2023-12-01 00:00:00+00', TIMESTAMPTZ '2024-03-15 00:00:00+00',
                                        INTERVAL 1 HOUR)) AS hour))
SELECT h.channel, h.hour, count(p.post_ts) AS n_waiting,
       count(p.post_ts) FILTER (WHERE p.post_ts < h.hour - INTERVAL 24 HOUR) AS n_over_24h,
       count(p.post_ts) FILTER (WHERE p.reply_ts IS NULL) AS n_never_answered
FROM hours h LEFT JOIN posts p
  ON p.channel = h.channel AND p.post_ts <= h.hour AND (p.reply_ts > h.hour OR p.reply_ts IS NULL)
GROUP BY ALL
"""

ANSWER_CURVE_SQL = f"""
WITH {_WAITING},
waits AS (
    SELECT channel, coalesce(reply_ts <= run_time, false) AS answered,
           greatest(0, CAST(floor((epoch_us(CASE WHEN reply_ts <= run_time THEN reply_ts ELSE run_time END)
                                   - epoch_us(post_ts)) / 3600000000) AS BIGINT)) AS hours
    FROM posts, (SELECT TIMESTAMPTZ '2024-03-15 00:00:00+00' AS run_time) WHERE post_ts <= run_time),
answers AS (SELECT channel, hours, count(*) AS n_answered FROM waits WHERE answered GROUP BY ALL),
risks AS (
    SELECT a.channel, a.hours, count(*) AS n_at_risk, any_value(a.n_answered) AS n_answered
    FROM answers a JOIN waits w ON w.channel = a.channel AND w.hours >= a.hours GROUP BY ALL)
SELECT r.channel, r.hours, any_value(r.n_at_risk) AS n_at_risk, any_value(r.n_answered) AS n_answered,
       1 - product(1 - e.n_answered / e.n_at_risk) AS answered_share
FROM risks r JOIN risks e ON e.channel = r.channel AND e.hours <= r.hours GROUP BY r.channel, r.hours
"""

CUSTOMER_CASES_SQL = f"""
WITH store AS ({thread_sql.MESSAGE_STORE_SQL}),
brand AS (SELECT DISTINCT CAST(account_id AS BIGINT) AS id FROM brand_accounts
          WHERE channel = 'thread' AND account_id IS NOT NULL),
sides AS (
    SELECT id, created_ts, user_id AS author, user_id IN (FROM brand) AS by_brand,
           CASE WHEN user_id IN (FROM brand) THEN in_reply_to_user_id ELSE user_id END AS customer
    FROM store WHERE created_ts IS NOT NULL),
contacts AS (SELECT * FROM sides WHERE customer IS NOT NULL AND customer NOT IN (FROM brand)),
gaps AS (
    SELECT *, coalesce(created_ts - lag(created_ts) OVER w > INTERVAL 604800 SECOND, true) AS opens
    FROM contacts WINDOW w AS (PARTITION BY customer ORDER BY created_ts, id)),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY customer ORDER BY created_ts, id) AS case_no FROM gaps)
SELECT customer AS user_id, min(created_ts) AS opened_at, max(created_ts) AS last_at,
       count(*) FILTER (WHERE NOT by_brand) AS n_customer, count(*) FILTER (WHERE by_brand) AS n_brand,
       count(DISTINCT author) FILTER (WHERE by_brand) AS n_agents,
       arg_max(by_brand, (created_ts, id)) AS brand_last
FROM numbered GROUP BY customer, case_no
"""

WORD_SURGES_SQL = f"""
WITH messages AS (
    SELECT 'thread' AS channel, CAST(user_id AS VARCHAR) AS customer, CAST(created_ts AS DATE) AS day, text
    FROM ({thread_sql.MESSAGE_STORE_SQL})
    WHERE user_id NOT IN (SELECT account_id FROM brand_accounts WHERE channel = 'thread' AND account_id IS NOT NULL)
    UNION ALL
    SELECT 'wall', from_user_id, CAST(posted_at AS DATE), message FROM wall_posts
    WHERE post_id IN (SELECT post_id FROM ({wall_sql.WALL_CUSTOMER_POSTS_SQL}))
      AND from_user_id NOT IN (SELECT CAST(account_id AS VARCHAR) FROM brand_accounts WHERE channel = 'wall')),
said AS (SELECT DISTINCT channel, customer, day, unnest(regexp_split_to_array(lower(text), '[ \\t\\r\\n]+')) AS word
         FROM messages WHERE customer IS NOT NULL AND day IS NOT NULL),
daily AS (SELECT channel, day, word, count(*) AS n_customers FROM said WHERE word <> '' AND word NOT LIKE '@%' GROUP BY ALL),
usual AS (
    SELECT *, coalesce(sum(n_customers) OVER (PARTITION BY channel, word ORDER BY day
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28.0 AS expected FROM daily)
SELECT channel, day, word, n_customers, CAST(expected AS DOUBLE) AS expected,
       (n_customers - expected) / sqrt(expected + 1) AS score
FROM usual WHERE day BETWEEN DATE '2023-12-29' AND DATE '2024-03-14' AND (n_customers - expected) / sqrt(expected + 1) >= 3
"""
