"""Reference SQL (DuckDB dialect) stating what the wall jobs return, with the default run time."""

from __future__ import annotations

_RULES_CTE = """
page AS (SELECT CAST(min(account_id) AS VARCHAR) AS p FROM brand_accounts WHERE channel = 'wall' AND role = 'page'),
support AS (SELECT CAST(min(account_id) AS VARCHAR) AS s FROM brand_accounts WHERE channel = 'wall' AND role = 'support'),
customer_posts AS (
    SELECT w.post_id,
        CASE WHEN strpos(w.post_id, '_') > 0 THEN
            'https://wall.example.com/permalink.php?id=' || (SELECT p FROM page) || '&v=wall&story_fbid='
            || substr(w.post_id, strpos(w.post_id, '_') + 1) END AS post_url,
        w.posted_at AS post_ts, w.message AS post_text
    FROM wall_posts w
    WHERE w.page_id = (SELECT p FROM page) AND w.from_user_id <> (SELECT p FROM page)
      AND w.posted_at BETWEEN TIMESTAMPTZ '2014-10-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-15 00:00:00+00'),
brand_comments AS (
    SELECT c.*, (c.from_user_id = (SELECT s FROM support)
                 OR (c.from_user_id = (SELECT p FROM page) AND EXISTS (
                     SELECT 1 FROM marker_rules r WHERE r.channel = 'wall' AND
                     CASE WHEN r.case_sensitive THEN contains(c.message, r.pattern)
                          ELSE contains(lower(c.message), lower(r.pattern)) END))) AS is_support
    FROM wall_comments c
    WHERE c.page_id = (SELECT p FROM page) AND c.from_user_id IN ((SELECT p FROM page), (SELECT s FROM support)))
"""


def _wall_flag(use: str) -> str:
    return (
        f"CASE WHEN EXISTS (SELECT 1 FROM marker_rules r WHERE r.channel = 'wall' AND r.use = '{use}' AND "
        f"CASE WHEN r.case_sensitive THEN contains(x.reply_text, r.pattern) "
        f"ELSE contains(lower(x.reply_text), lower(r.pattern)) END) THEN 'Y' ELSE 'N' END AS {use}"
    )


def _first(where: str) -> str:
    return f"""
first_reply AS (
    SELECT parent_post_id AS post_id, commented_at AS reply_ts, message AS reply_text FROM brand_comments
    WHERE {where}
    QUALIFY row_number() OVER (PARTITION BY parent_post_id ORDER BY commented_at, message, comment_id) = 1)
"""


WALL_CUSTOMER_POSTS_SQL = "WITH " + _RULES_CTE.strip() + "\nSELECT * FROM customer_posts"

_REPORT8 = """
SELECT x.post_id, x.post_url, x.post_ts, x.post_text, CAST(x.post_ts AS DATE) AS post_day,
       x.reply_ts, x.reply_text,
       CAST(trunc((epoch(x.reply_ts) - epoch(x.post_ts)) / 3600) AS BIGINT) AS gos{flags}
FROM (SELECT p.*, f.reply_ts, f.reply_text FROM customer_posts p JOIN first_reply f USING (post_id)) x
"""

WALL_FIRST_TOUCH_SQL = "WITH " + _RULES_CTE.strip() + "," + _first("true").strip() + _REPORT8.format(flags="")

WALL_FIRST_SUPPORT_SQL = (
    "WITH "
    + _RULES_CTE.strip()
    + ","
    + _first("is_support").strip()
    + _REPORT8.format(
        flags=", " + ", ".join(_wall_flag(u) for u in ("agent_a", "agent_b", "escalated", "care_team"))
    )
)

WALL_UNANSWERED_SQL = "WITH " + _RULES_CTE.strip() + """
SELECT p.* FROM customer_posts p
WHERE NOT EXISTS (
    SELECT 1 FROM wall_comments c
    WHERE c.parent_post_id = p.post_id
      AND c.from_user_id IN ((SELECT p FROM page), (SELECT s FROM support))
      AND c.commented_at BETWEEN TIMESTAMPTZ '2014-10-01 00:00:00+00' AND TIMESTAMPTZ '2024-03-15 00:00:00+00')
"""

WALL_BRAND_REPLIES_SQL = "WITH " + _RULES_CTE.strip() + """
SELECT c.parent_post_id AS post_id, c.comment_id, c.commented_at AS reply_ts, c.is_support
FROM brand_comments c JOIN customer_posts p ON p.post_id = c.parent_post_id
"""

WALL_POST_PERMALINKS_SQL = """
WITH page AS (SELECT CAST(min(account_id) AS VARCHAR) AS p FROM brand_accounts WHERE channel = 'wall' AND role = 'page')
SELECT post_id,
    CASE WHEN strpos(post_id, '_') > 0 THEN
        'https://wall.example.com/permalink.php?id=' || (SELECT p FROM page) || '&v=wall&story_fbid='
        || substr(post_id, strpos(post_id, '_') + 1) END AS post_url
FROM wall_posts
"""
