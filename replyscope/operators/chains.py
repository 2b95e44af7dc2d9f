"""Reply chains: following parent links from messages to the top of their conversation.

Threads can be hundreds of messages deep, so walking one hop per Spark round
would need as many rounds as the deepest thread. Both walks here double instead:

* ``walk_up`` uses pointer jumping. Each round every unfinished message jumps
  to its target's target, so ``k`` rounds cover ``2**k`` hops, and it reduces
  the chain above every message (its top, and the farthest anchor, touch and
  support candidates) as it goes. Thread reports and conversation roots come
  from it, so no job that only needs a reduction builds per-seed chain rows,
  whose number grows with the square of a thread's depth.
* ``chain_members`` marks every message on some seed's chain with the same
  per-round jumps.
* ``reply_chains`` lists chain rows: with jump tables ``J_k`` (the ancestor
  ``2**k`` hops up) it grows every seed's chain from hops ``[0, 2**k)`` to
  ``[0, 2**(k+1))`` with one join per round.

Every round is checkpointed to the shared checkpoint folder, which keeps plans
short and lets a lost executor cost one round, not the whole walk. Joins are on
message ids; the side keyed by unique id is the lookup side, and adaptive
execution splits a hot key (one message that very many messages answer) on the
other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replyscope.session import materialize

# A parent link can end a chain in three ways.
END_ROOT = "root"
END_DEAD = "dead"
END_MISSING = "missing"

# Parents are older than their replies, so chains are finite; a walk that needs
# more rounds than this has met a cycle in the data.
MAX_ROUNDS = 62


def known_ids(store: DataFrame, tombstones: DataFrame, role: Column | None = None) -> DataFrame:
    """Per id: whether it is stored, whether it is tombstoned and (given ``role``) whether it is a customer message."""
    customer = (role == F.lit("customer")) if role is not None else F.lit(False)
    stored = store.select("id", F.lit(True).alias("stored"), F.lit(False).alias("dead"), customer.alias("customer"))
    dead = tombstones.select("id", F.lit(False).alias("stored"), F.lit(True).alias("dead"), F.lit(False).alias("customer"))
    return (
        stored.unionByName(dead)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.bool_or("stored").alias("stored"),
            F.bool_or("dead").alias("dead"),
            F.bool_or(F.coalesce(F.col("customer"), F.lit(False))).alias("customer"),
        )
    )


def parent_links(store: DataFrame, tombstones: DataFrame, role: Column | None = None) -> DataFrame:
    """Per stored message: ``up`` (its parent if stored) and ``end`` (how the chain ends there, else null).

    ``end`` is ``root`` for a null parent, ``dead`` for an unstored tombstoned
    parent and ``missing`` for an unstored parent that is not tombstoned.

    Given a ``role`` expression over the store, the links also carry each
    message's ``role`` and ``answers``: the parent's id when a brand message
    answers a stored customer message, which is the anchor candidate it offers.
    """
    # The parent's facts are looked up once per distinct parent and stored. The messages
    # then join them by themselves, so that adaptive execution can split a parent that very
    # many messages answer. Roots have no parent to look up and stay out of the join.
    customer = (role == F.lit("customer")) if role is not None else F.lit(False)
    parents = store.select(
        F.col("id").alias("parent_id"), F.lit(True).alias("p_stored"), customer.alias("p_customer")
    )
    dead = (
        tombstones.select(F.col("id").alias("parent_id"))
        .where(F.col("parent_id").isNotNull())
        .distinct()
        .select("parent_id", F.lit(True).alias("p_dead"))
    )
    extra = [role.alias("role")] if role is not None else []
    msgs = store.select("id", F.col("in_reply_to_status_id").alias("parent_id"), *extra)
    replies = msgs.where(F.col("parent_id").isNotNull())
    asked = replies.select("parent_id").distinct()
    facts = materialize(asked.join(parents, "parent_id", "left").join(dead, "parent_id", "left"))
    roots = msgs.where(F.col("parent_id").isNull())
    links = replies.join(facts, "parent_id").unionByName(roots, allowMissingColumns=True)
    p_stored = F.coalesce(F.col("p_stored"), F.lit(False))
    p_dead = F.coalesce(F.col("p_dead"), F.lit(False))
    end = (
        F.when(F.col("parent_id").isNull(), F.lit(END_ROOT))
        .when(p_stored, F.lit(None).cast("string"))
        .when(p_dead, F.lit(END_DEAD))
        .otherwise(F.lit(END_MISSING))
    )
    out = [F.col("id"), F.when(p_stored, F.col("parent_id")).alias("up"), end.alias("end")]
    if role is not None:
        answers = (F.col("role") != F.lit("customer")) & F.coalesce(F.col("p_customer"), F.lit(False))
        out += [F.col("role"), F.when(answers, F.col("parent_id")).alias("answers")]
    return links.select(*out)


def walk_up(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Pointer jumping over every stored message, reducing its whole chain on the way up.

    Returns the final state, one row per stored message:

    * ``top_id``, ``depth``, ``top_end``: the last stored ancestor, the links
      followed to reach it, and how the chain ends there;
    * when ``links`` carries ``role`` and ``answers``: ``anchor_id`` (the
      farthest anchor candidate offered), ``touch_id`` (farthest support or
      reply message), ``support_id`` (farthest support message) and
      ``far_customer`` (farthest customer message) on the message's chain.

    and, per round ``r``, the jump table ``(id, jump)`` to the ancestor
    ``2**r`` hops up (messages with no such ancestor are left out).

    In state ``r`` an unfinished message covers hops ``[0, 2**r)`` of its chain
    and its ``jump`` is the message at hop ``2**r``; a finished one covers its
    whole chain. A round appends the target's covered segment to each unfinished
    message's own. Everything in the target's segment is farther from the
    message than anything in its own, so "farthest match wins" becomes
    ``coalesce(target's, own)``. The cost is one join of the unfinished rows per
    round, ``log2`` of the deepest chain rounds in all, however many messages
    share a chain; no per-seed chain rows are built.

    A message that nothing reaches in ``2**r`` hops is not reached in more either. Every other
    round drops such messages from those looked up, so later rounds move few rows.
    """
    cols = set(links.columns)
    reduce_roles = {"role", "answers"} <= cols
    reduced = ["anchor_id", "touch_id", "support_id", "far_customer"] if reduce_roles else []
    first = [
        "id",
        F.col("up").alias("jump"),
        F.when(F.col("up").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("dist"),
        F.when(F.col("up").isNull(), F.col("id")).alias("top_id"),
        F.when(F.col("up").isNull(), F.col("end")).alias("top_end"),
    ]
    if reduce_roles:
        role = F.col("role")
        first += [
            F.col("answers").alias("anchor_id"),
            F.when(role.isin("support", "reply"), F.col("id")).alias("touch_id"),
            F.when(role == F.lit("support"), F.col("id")).alias("support_id"),
            F.when(role == F.lit("customer"), F.col("id")).alias("far_customer"),
        ]
    state = materialize(links.select(*first))
    # Finished rows are written once, in the round that finishes them; each round
    # rewrites only the rows still climbing, which thin out quickly in a bushy forest.
    finished = [state.where(F.col("jump").isNull())]
    reachable = list(finished)  # finished rows that a later round may look up
    active = state.where(F.col("jump").isNotNull())
    jumps = []
    while not active.isEmpty():
        if len(jumps) >= MAX_ROUNDS:
            raise RuntimeError("parent links contain a cycle")
        jumps.append(active.select("id", "jump"))
        known = reduce(DataFrame.unionByName, [*reachable, active])
        if len(jumps) % 2 == 0:
            known = materialize(known.join(active.select(F.col("jump").alias("id")).distinct(), "id", "left_semi"))
            reachable = [known.where(F.col("jump").isNull())]
        target = known.select(
            F.col("id").alias("jump"),
            F.col("jump").alias("t_jump"),
            F.col("dist").alias("t_dist"),
            F.col("top_id").alias("t_top"),
            F.col("top_end").alias("t_end"),
            *[F.col(c).alias(f"t_{c}") for c in reduced],
        )
        stepped = materialize(
            active.join(target, "jump", "inner").select(
                "id",
                F.col("t_jump").alias("jump"),
                (F.col("dist") + F.col("t_dist")).alias("dist"),
                F.col("t_top").alias("top_id"),
                F.col("t_end").alias("top_end"),
                *[F.coalesce(F.col(f"t_{c}"), F.col(c)).alias(c) for c in reduced],
            )
        )
        finished.append(stepped.where(F.col("jump").isNull()))
        reachable.append(finished[-1])
        active = stepped.where(F.col("jump").isNotNull())
    done = finished[0]
    for piece in finished[1:]:
        done = done.unionByName(piece)
    final = done.select("id", "top_id", F.col("dist").cast("int").alias("depth"), "top_end", *reduced)
    return final, jumps


END_STOP = "stop"


def cut_links(links: DataFrame, stops: DataFrame) -> DataFrame:
    """``links`` with every chain cut at the ``stops`` (a DataFrame of ``id``).

    A stop ends each chain that reaches it (``end`` is ``stop``) and contributes
    nothing itself: no role and no anchor candidate. A message directly below a
    stop offers no anchor candidate either, since the candidate would be the stop.
    Walking the cut links reduces, for every message, only the hops below the
    first stop on its chain.
    """
    # Stored, so that adaptive execution can split roots and much-answered parents in the joins.
    stop_ids = materialize(stops.select("id").where(F.col("id").isNotNull()).distinct())
    own = stop_ids.select("id", F.lit(True).alias("_is_stop"))
    above = stop_ids.select(F.col("id").alias("up"), F.lit(True).alias("_up_stop"))
    marked = links.join(own, "id", "left").join(above, "up", "left")
    is_stop = F.coalesce(F.col("_is_stop"), F.lit(False))
    up_stop = F.coalesce(F.col("_up_stop"), F.lit(False))
    cols = [
        "id",
        F.when(~is_stop, F.col("up")).alias("up"),
        F.when(is_stop, F.lit(END_STOP)).otherwise(F.col("end")).alias("end"),
    ]
    if "role" in links.columns:
        cols.append(F.when(~is_stop, F.col("role")).alias("role"))
    if "answers" in links.columns:
        cols.append(F.when(~is_stop & ~up_stop, F.col("answers")).alias("answers"))
    return marked.select(*cols)


def conversation_roots(links: DataFrame) -> DataFrame:
    """For every stored message: the last stored ancestor reached (``top_id``), the links followed, and how it ends."""
    final, _ = walk_up(links.select("id", "up", "end"))
    return final.select("id", "top_id", "depth", "top_end")


def chain_members(seeds: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Every message on some seed's chain (the stored seeds and all their stored ancestors), once each.

    ``jumps`` are the per-round jump tables of ``walk_up``. After round ``r`` the
    set holds every message fewer than ``2**(r+1)`` hops above a seed: each
    member adds the ancestor ``2**r`` hops above it. Both sides of each join are
    unique by id, and repeats of a shared ancestor are dropped map-side.
    """
    members = materialize(seeds.select(F.col("seed_id").alias("id")).where(F.col("id").isNotNull()).distinct())
    for jump in jumps:
        reached = members.join(jump, "id", "inner").select(F.col("jump").alias("id"))
        members = materialize(members.unionByName(reached).distinct())
    return members


def jump_levels(links: DataFrame, carry: tuple[str, ...] = ()) -> list[tuple[DataFrame, int]]:
    """Jump tables ``(id, anc, anc_end, anc_<carry>...)``: per level, the ancestor ``step = 2**k`` hops up.

    Level ``k + 1`` is level ``k`` joined with itself. Each level is checkpointed,
    since the next one reads it twice; the list ends at the first empty level.
    """
    nodes = links.select("id", "up", "end", *carry)
    anc_cols = ["anc_end", *[f"anc_{c}" for c in carry]]
    ends = nodes.select(
        F.col("id").alias("anc"), F.col("end").alias("anc_end"), *[F.col(c).alias(f"anc_{c}") for c in carry]
    )
    jump = materialize(
        nodes.where(F.col("up").isNotNull())
        .select("id", F.col("up").alias("anc"))
        .join(ends, "anc", "inner")
        .select("id", "anc", *anc_cols)
    )
    levels = []
    step = 1
    while not jump.isEmpty():
        if len(levels) >= MAX_ROUNDS:
            raise RuntimeError("parent links contain a cycle")
        levels.append((jump, step))
        jump = materialize(
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.anc") == F.col("b.id"), "inner")
            .select(F.col("a.id").alias("id"), F.col("b.anc").alias("anc"), *[F.col(f"b.{c}").alias(c) for c in anc_cols])
        )
        step *= 2
    return levels


def reply_chains(
    links: DataFrame,
    seeds: DataFrame,
    levels: list[tuple[DataFrame, int]] | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Every seed's chain: ``(seed_id, hop, id, chain_end)``, hop 0 being the seed.

    ``links`` comes from ``parent_links``; ``seeds`` has a ``seed_id`` column of
    stored message ids (repeats are collapsed). Every row carries its chain's end,
    and the ``carry`` columns of its message (the levels must carry them too).

    After level ``k`` every seed holds its hops ``[0, 2**(k+1))``: each chain row
    looks up its ancestor ``2**k`` hops up and adds it as a new row. The levels
    are applied as a linear plan of left joins and materialized once.
    """
    nodes = links.select("id", "up", "end", *carry)
    if levels is None:
        levels = jump_levels(links, carry)
    seed_ids = seeds.select(F.col("seed_id")).where(F.col("seed_id").isNotNull()).distinct()
    chain = seed_ids.join(nodes, seed_ids["seed_id"] == nodes["id"], "inner").select(
        "seed_id", F.lit(0).cast("long").alias("hop"), "id", "end", *carry
    )
    for jump, step in levels:
        joined = chain.join(jump, "id", "left")
        here = F.struct(
            F.col("hop").alias("hop"), F.col("id").alias("id"), F.col("end").alias("end"),
            *[F.col(c).alias(c) for c in carry],
        )
        up = F.when(
            F.col("anc").isNotNull(),
            F.struct(
                (F.col("hop") + F.lit(step)).alias("hop"), F.col("anc").alias("id"), F.col("anc_end").alias("end"),
                *[F.col(f"anc_{c}").alias(c) for c in carry],
            ),
        )
        chain = joined.select(
            "seed_id", F.explode(F.filter(F.array(here, up), lambda r: r.isNotNull())).alias("r")
        ).select("seed_id", "r.*")
    chain = materialize(chain)
    tops = chain.where(F.col("end").isNotNull()).select("seed_id", F.col("end").alias("chain_end"))
    return chain.join(tops, "seed_id", "inner").select(
        "seed_id", F.col("hop").cast("int").alias("hop"), "id", "chain_end", *carry
    )
