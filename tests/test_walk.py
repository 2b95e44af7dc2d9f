"""The doubling walk against chain rows and a plain Python walk, on a made-up reply forest.

The forest mixes one deep thread (deeper than 256 messages, so the walk needs
nine rounds), one message answered by very many messages, alternating customer
and brand runs, and chains that end at a dead or a missing parent.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from replyscope.operators import chains as chain_ops
from replyscope.operators import threads as thread_ops

ROLES = ("customer", "support", "reply", "broadcast")


def _forest():
    rng = random.Random(7)
    parent, role = {}, {}
    # One deep thread: runs of customer messages answered by brand messages.
    prev = None
    for i in range(1, 301):
        parent[i] = prev
        role[i] = "customer" if (i // 3) % 2 == 0 else rng.choice(("support", "reply"))
        prev = i
    # A hot message: 400 direct answers, some of them answered again.
    parent[1000] = None
    role[1000] = "customer"
    for i in range(1001, 1401):
        parent[i] = 1000
        role[i] = rng.choice(ROLES)
    for i in range(1401, 1601):
        parent[i] = rng.randrange(1001, 1401)
        role[i] = rng.choice(ROLES)
    # Random small trees, some hanging under dead (5000..) or missing (6000..) parents.
    for i in range(2000, 2600):
        pick = rng.random()
        if pick < 0.2:
            parent[i] = None
        elif pick < 0.3:
            parent[i] = 5000 + rng.randrange(10)
        elif pick < 0.4:
            parent[i] = 6000 + rng.randrange(10)
        else:
            parent[i] = rng.randrange(2000, i) if i > 2000 else None
        role[i] = rng.choice(ROLES)
    dead = set(range(5000, 5010)) | {2500}
    seeds = [i for i in parent if role[i] != "customer" and rng.random() < 0.6]
    return parent, role, dead, seeds


def _python_walk(parent, role, dead, seed):
    chain = [seed]
    while parent[chain[-1]] is not None and parent[chain[-1]] in parent:
        chain.append(parent[chain[-1]])
    top = parent[chain[-1]]
    end = "root" if top is None else ("dead" if top in dead else "missing")
    anchor = touch = support = far_customer = None
    for hop, m in enumerate(chain):
        if role[m] in ("support", "reply"):
            touch = m
        if role[m] == "support":
            support = m
        if role[m] == "customer":
            far_customer = m
        if hop > 0 and role[m] == "customer" and role[chain[hop - 1]] != "customer":
            anchor = m
    return chain, (anchor, touch, support, end, far_customer if anchor is not None else None)


@pytest.fixture(scope="module")
def forest(spark):
    parent, role, dead, seeds = _forest()
    store = spark.createDataFrame(
        [(i, parent[i], role[i]) for i in parent], "id bigint, in_reply_to_status_id bigint, kind string"
    )
    tombstones = spark.createDataFrame([(i,) for i in sorted(dead)], "id bigint")
    links = chain_ops.parent_links(store, tombstones, F.col("kind"))
    seed_df = spark.createDataFrame([(s, n) for n, s in enumerate(seeds)], "seed_id bigint, seed_ord bigint")
    return parent, role, dead, seeds, links, seed_df


def test_walk_roles_match_python_and_chain_rows(spark, forest):
    parent, role, dead, seeds, links, seed_df = forest
    walked, jumps = chain_ops.walk_up(links)
    assert len(jumps) == 9
    cols = ["seed_id", "anchor_id", "touch_id", "support_id", "chain_end"]
    got = {tuple(r) for r in thread_ops.roles_from_walk(walked, seed_df).select(*cols).collect()}
    got_early = {
        (r[0], r[1]) for r in thread_ops.roles_from_walk(walked, seed_df, anchor="earliest")
        .select("seed_id", "anchor_id").collect()
    }
    want, want_early = set(), set()
    for s in seeds:
        _, (anchor, touch, support, end, far) = _python_walk(parent, role, dead, s)
        want.add((s, anchor, touch, support, end))
        want_early.add((s, far))
    assert got == want
    assert got_early == want_early

    rows = chain_ops.reply_chains(links, seed_df, carry=("role", "answers"))
    by_rows = {tuple(r) for r in thread_ops.thread_roles(rows, seed_df).select(*cols).collect()}
    assert by_rows == want


def test_chain_members_match_python(spark, forest):
    parent, role, dead, seeds, links, seed_df = forest
    _, jumps = chain_ops.walk_up(links)
    got = {r[0] for r in chain_ops.chain_members(seed_df, jumps).collect()}
    want = set()
    for s in seeds:
        chain, _ = _python_walk(parent, role, dead, s)
        want.update(chain)
    assert got == want


def test_conversation_roots_match_python(spark, forest):
    parent, role, dead, _, links, _ = forest
    got = {tuple(r) for r in chain_ops.conversation_roots(links).collect()}
    want = set()
    for m in parent:
        chain, (_, _, _, end, _) = _python_walk(parent, role, dead, m)
        want.add((m, chain[-1], len(chain) - 1, end))
    assert got == want
