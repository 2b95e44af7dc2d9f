"""Response times of single messages: equal to the export's own walks, and the same whatever else is asked for."""

from __future__ import annotations

from pyspark.sql import functions as F

from replyscope.plans.thread_jobs import message_response_lookup, thread_first_touch, thread_roles


def test_lookup_agrees_with_the_walks_of_exported_messages(spark, sf0001):
    found = {r.message_id: r for r in message_response_lookup(spark, sf0001).collect()}
    listed = thread_roles(spark, sf0001).where("anchor_id IS NOT NULL AND touch_id IS NOT NULL").collect()
    assert listed and len(found) >= len(listed)
    for r in listed:
        got = found[r.seed_id]
        assert (got.anchor_id, got.touch_id, got.support_id) == (r.anchor_id, r.touch_id, r.support_id)
        assert got.support_id is not None or got.support_gos is None
    hours = {(r.anchor_id, r.gos) for r in found.values()}
    for r in thread_first_touch(spark, sf0001).collect():
        assert (int(r.post_id), r.gos) in hours

    some = sorted(found)[::7]
    ids = spark.createDataFrame([(i,) for i in [*some, some[0], -1, None]], "id long")
    asked = message_response_lookup(spark, sf0001, ids)
    assert {r.message_id: r for r in asked.collect()} == {i: found[i] for i in some}
    assert asked.where(F.col("message_id").isNull()).isEmpty()
