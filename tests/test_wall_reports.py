"""Wall-channel jobs agree with the reference SQL on the test tables."""

from __future__ import annotations

import pytest

from replyscope.plans import wall_jobs, wall_sql
from tests.oracle import assert_same_rows

CASES = [
    ("wall_customer_posts", wall_sql.WALL_CUSTOMER_POSTS_SQL),
    ("wall_first_touch", wall_sql.WALL_FIRST_TOUCH_SQL),
    ("wall_first_support", wall_sql.WALL_FIRST_SUPPORT_SQL),
    ("wall_unanswered", wall_sql.WALL_UNANSWERED_SQL),
    ("wall_brand_replies", wall_sql.WALL_BRAND_REPLIES_SQL),
    ("wall_post_permalinks", wall_sql.WALL_POST_PERMALINKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, name, sql):
    base = request.getfixturevalue(tables)
    df = getattr(wall_jobs, name)(spark, base)
    n = assert_same_rows(df, base, sql)
    if tables == "sf001":
        assert n > 0
