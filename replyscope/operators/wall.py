"""Wall-channel reports: page posts answered (or not) by brand comments.

A customer post is on the brand page, not written by the page (posts by the
support account count), and made inside the reporting window. A brand comment is
on the page and written by the page or the support account; a support comment is
any such comment by the support account, or a page comment carrying a wall marker.

Comments are reduced per parent post *before* the join with posts, so the join
is one-to-one and a post with very many comments is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replyscope.config import FLAG_USES, Rules, as_utc
from replyscope.functions.hours import whole_hours
from replyscope.functions.links import wall_post_url
from replyscope.functions.markers import contains_any, yes_no

WALL = "wall"


def _lit_or_null(value: str | None) -> Column:
    return F.lit(value).cast("string")


def _in_window(time: str, rules: Rules) -> Column:
    return F.col(time).between(F.lit(as_utc(rules.window_start)), F.lit(as_utc(rules.run_time)))


def wall_post_permalinks(posts: DataFrame, rules: Rules) -> DataFrame:
    return posts.select("post_id", wall_post_url(rules.wall_page_id, F.col("post_id")).alias("post_url"))


def is_customer_post(rules: Rules) -> Column:
    """Whether a post is on the brand page, not written by it, and made inside the window."""
    page = _lit_or_null(rules.wall_page_id)
    return (F.col("page_id") == page) & (F.col("from_user_id") != page) & _in_window("posted_at", rules)


def customer_posts(posts: DataFrame, rules: Rules) -> DataFrame:
    """Customer posts on the brand page inside the window, as the 4-column report."""
    return posts.where(is_customer_post(rules)).select(
        "post_id",
        wall_post_url(rules.wall_page_id, F.col("post_id")).alias("post_url"),
        F.col("posted_at").alias("post_ts"),
        F.col("message").alias("post_text"),
    )


def _by_brand(rules: Rules) -> Column:
    authors = [a for a in (rules.wall_page_id, rules.wall_support_id) if a is not None]
    return F.col("from_user_id").isin(*authors) if authors else F.lit(False)


def brand_comments(comments: DataFrame, rules: Rules) -> DataFrame:
    """Comments on the page by the page or the support account, with a support flag."""
    page = _lit_or_null(rules.wall_page_id)
    marked = contains_any("message", rules.patterns(WALL))
    support = F.coalesce(F.col("from_user_id") == _lit_or_null(rules.wall_support_id), F.lit(False)) | (
        F.coalesce(F.col("from_user_id") == page, F.lit(False)) & marked
    )
    return comments.where(
        (F.col("page_id") == page) & _by_brand(rules) & F.col("parent_post_id").isNotNull()
    ).select(
        "comment_id",
        F.col("parent_post_id").alias("post_id"),
        F.col("commented_at").alias("reply_ts"),
        F.col("message").alias("reply_text"),
        support.alias("is_support"),
    )


def wall_brand_replies(posts: DataFrame, comments: DataFrame, rules: Rules) -> DataFrame:
    """Every (customer post, brand comment) pair, marking support comments."""
    cust = customer_posts(posts, rules).select("post_id")
    return brand_comments(comments, rules).join(cust, "post_id", "left_semi").select(
        "post_id", "comment_id", "reply_ts", "is_support"
    )


def _earliest(comments: DataFrame) -> DataFrame:
    order = F.struct("reply_ts", "reply_text", "comment_id")
    return comments.groupBy("post_id").agg(
        F.min_by(F.struct("reply_ts", "reply_text", "comment_id"), order).alias("r")
    ).select("post_id", "r.reply_ts", "r.reply_text", "r.comment_id")


def wall_first_touch(posts: DataFrame, comments: DataFrame, rules: Rules) -> DataFrame:
    """Whole hours from each customer post to its earliest brand comment (ties: message, then comment id)."""
    first = _earliest(brand_comments(comments, rules))
    joined = customer_posts(posts, rules).join(first, "post_id", "inner")
    return joined.select(
        "post_id",
        "post_url",
        "post_ts",
        "post_text",
        F.to_date("post_ts").alias("post_day"),
        "reply_ts",
        "reply_text",
        whole_hours("post_ts", "reply_ts").alias("gos"),
    )


def posts_with_first_reply(posts: DataFrame, comments: DataFrame, rules: Rules) -> DataFrame:
    """Every customer post with the time of its earliest brand comment, null if it has none."""
    first = _earliest(brand_comments(comments, rules)).select("post_id", "reply_ts")
    return customer_posts(posts, rules).join(first, "post_id", "left")


def wall_first_support(posts: DataFrame, comments: DataFrame, rules: Rules) -> DataFrame:
    """Whole hours to the earliest support comment, with the wall-marker flags of that comment."""
    first = _earliest(brand_comments(comments, rules).where(F.col("is_support")))
    joined = customer_posts(posts, rules).join(first, "post_id", "inner")
    flags = {u: contains_any("reply_text", rules.patterns(WALL, u)) for u in FLAG_USES}
    return joined.select(
        "post_id",
        "post_url",
        "post_ts",
        "post_text",
        F.to_date("post_ts").alias("post_day"),
        "reply_ts",
        "reply_text",
        whole_hours("post_ts", "reply_ts").alias("gos"),
        *[yes_no(flags[u]).alias(u) for u in FLAG_USES],
    )


def wall_unanswered(posts: DataFrame, comments: DataFrame, rules: Rules) -> DataFrame:
    """Customer posts without a page or support comment inside the window (the comment's page is not checked)."""
    answers = comments.where(
        _by_brand(rules)
        & F.col("parent_post_id").isNotNull()
        & _in_window("commented_at", rules)
    ).select(F.col("parent_post_id").alias("post_id")).distinct()
    return customer_posts(posts, rules).join(answers, "post_id", "left_anti")
