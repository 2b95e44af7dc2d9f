"""Connected components of a graph held in a DataFrame, by alternating star rounds.

Every node is repeatedly hooked to the smallest id that it or its neighbours know
(large-star, then small-star) until each component is one star around its smallest
node. Rounds are joins and aggregations over the links only; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replyscope.session import materialize

MAX_ROUNDS = 100
# Links that one task writes. Rounds handle few links in few tasks, whatever the session's shuffle width.
LINKS_PER_TASK = 500_000


def _narrow(rows: DataFrame, links: int) -> DataFrame:
    """Spread ``rows`` over tasks by the number of links.

    What was aggregated by a node is dealt out anew after this, so a join by the same node can
    split a node that very many links share.
    """
    return rows.coalesce(max(2, links // LINKS_PER_TASK))


def _smallest(links: DataFrame, n: int) -> DataFrame:
    """Each node with the smallest id among itself and the nodes it points to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _narrow(lowest, n)


def _large_star(links: DataFrame, n: int) -> DataFrame:
    """Hook each node's larger neighbours to the smallest id it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hooked = both.join(_smallest(both, n), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _narrow(hooked, n)


def _small_star(links: DataFrame, n: int) -> DataFrame:
    """Hook each node and its smaller neighbours to the smallest of them; links point downwards."""
    hooked = links.join(_smallest(links, n), "a")
    hooked = hooked.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).filter("a > b")
    return _narrow(hooked, n)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label linked nodes: rows ``(node, component)``, the component being its smallest node.

    Only nodes with a link to another node are listed, and a component's smallest node
    is not. Self links and links with a null end are ignored.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("real"))
    links = materialize(links.filter("real").drop("real").distinct())
    before, n = None, links.count()
    for _ in range(MAX_ROUNDS):
        links = materialize(_narrow(_small_star(_large_star(links, n), n).distinct(), n))
        # A round that changes nothing leaves the stars; their number and id sums tell.
        now = links.agg(
            F.count("*").alias("n"), F.sum(F.col("a").cast("decimal(38,0)")).alias("a"),
            F.sum(F.col("b").cast("decimal(38,0)")).alias("b"),
        ).first()
        if now == before or now["n"] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, n = now, now["n"]
    raise RuntimeError("the link graph did not settle")
