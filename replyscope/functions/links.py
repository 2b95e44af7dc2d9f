"""Public links of thread messages and wall posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replyscope.config import (
    MESSAGE_LINK_MIDDLE,
    MESSAGE_LINK_PREFIX,
    WALL_LINK_MIDDLE,
    WALL_LINK_PREFIX,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_url(user_id, message_id) -> Column:
    """``http://chirp.example.com/{user}/status/{id}`` in plain decimal; null if either id is null."""
    return F.concat(
        F.lit(MESSAGE_LINK_PREFIX),
        _col(user_id).cast("string"),
        F.lit(MESSAGE_LINK_MIDDLE),
        _col(message_id).cast("string"),
    )


def wall_post_url(page_id: str | None, post_id) -> Column:
    """Wall permalink from the text after the first underscore of the post id; null without one."""
    pid = _col(post_id)
    pos = F.instr(pid, "_")
    story = pid.substr(pos + 1, F.length(pid))
    if page_id is None:
        return F.lit(None).cast("string")
    return F.when(
        pos > 0,
        F.concat(F.lit(WALL_LINK_PREFIX), F.lit(page_id), F.lit(WALL_LINK_MIDDLE), story),
    )
