"""Per-job context over the stored tables.

A job often needs the same intermediates several times (the store feeds the chain
walk, the roles and the report columns). The context builds each one once and
checkpoints the ones that are reused or iterated over, so Spark neither repeats
the archive aggregation nor carries long lineage.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replyscope.config import Rules, load_rules
from replyscope.operators import chains as chain_ops
from replyscope.operators import roles as role_ops
from replyscope.operators import store as store_ops
from replyscope.operators import threads as thread_ops
from replyscope.session import bucketed, ensure_utc, materialize
from replyscope.sources.export import export_seeds
from replyscope.sources.tables import read_table


# Per-message columns carried along every chain row.
CHAIN_CARRY = ("role", "answers")


class Tables:
    """Lazy access to the stored tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        ensure_utc(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


class ThreadContext:
    """Thread-channel intermediates over one set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        base: str | None = None,
        *,
        thread_messages: DataFrame | None = None,
        listening_export: DataFrame | None = None,
        tombstones: DataFrame | None = None,
        store: DataFrame | None = None,
        rules: Rules | None = None,
        run_time: datetime | None = None,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.tables = Tables(spark, base) if base is not None else None
        self._thread_messages = thread_messages
        self._listening_export = listening_export
        self._tombstones = tombstones
        self._store = store
        self._rules = rules
        self._run_time = run_time

    def table(self, name: str) -> DataFrame:
        if self.tables is None:
            raise ValueError(f"no base folder given for table {name}")
        return getattr(self.tables, name)

    @cached_property
    def rules(self) -> Rules:
        if self._rules is not None:
            return self._rules
        return load_rules(self.table("brand_accounts"), self.table("marker_rules"), self._run_time)

    @cached_property
    def accounts(self) -> Rules:
        """The rules without marker patterns, for jobs that only tell brand accounts from customers."""
        return self._rules if self._rules is not None else load_rules(self.table("brand_accounts"))

    @cached_property
    def thread_messages(self) -> DataFrame:
        return self._thread_messages if self._thread_messages is not None else self.table("thread_messages")

    @cached_property
    def tombstones(self) -> DataFrame:
        return self._tombstones if self._tombstones is not None else self.table("tombstones")

    @cached_property
    def store(self) -> DataFrame:
        if self._store is not None:
            return self._store
        return bucketed(store_ops.message_store(self.thread_messages), "id")

    def stored(self, *columns: str) -> DataFrame:
        """A few columns of the store for jobs that read it once; the store itself isn't written for them."""
        if self._store is not None:
            return self._store.select("id", *columns)
        return store_ops.store_columns(self.thread_messages, *columns)

    @cached_property
    def roles(self) -> DataFrame:
        return role_ops.message_roles(self.store, self.rules)

    @cached_property
    def export(self) -> DataFrame:
        listed = self._listening_export if self._listening_export is not None else self.table("listening_export")
        return export_seeds(listed, self.accounts)

    @cached_property
    def seeds(self) -> DataFrame:
        return thread_ops.stored_seeds(self.export, self.store)

    @cached_property
    def links(self) -> DataFrame:
        """Parent links carrying each message's role and the anchor candidate it offers."""
        role = role_ops.role_column(self.rules)
        return materialize(chain_ops.parent_links(self.store, self.tombstones, role))

    @cached_property
    def chains(self) -> DataFrame:
        """Every seed's chain, each row carrying its message's ``role`` and ``answers``."""
        return chain_ops.reply_chains(self.links, self.seeds, carry=CHAIN_CARRY)

    @cached_property
    def walk(self) -> tuple[DataFrame, list[DataFrame]]:
        """Per-message chain reductions and the per-round jump tables (see ``walk_up``)."""
        return chain_ops.walk_up(self.links)

    @cached_property
    def bare_walk(self) -> tuple[DataFrame, list[DataFrame]]:
        """The walk without roles, for jobs that only ask where chains lead."""
        if "walk" in self.__dict__:
            return self.walk
        return chain_ops.walk_up(materialize(chain_ops.parent_links(self.store, self.tombstones)))

    @cached_property
    def members(self) -> DataFrame:
        """Ids on any seed's chain."""
        return chain_ops.chain_members(self.seeds, self.bare_walk[1])

    def thread_roles(self, anchor: str = "nearest") -> DataFrame:
        if anchor == "nearest":
            return self._nearest_roles
        return thread_ops.roles_from_walk(self.walk[0], self.seeds, anchor=anchor)

    @cached_property
    def _nearest_roles(self) -> DataFrame:
        return materialize(thread_ops.roles_from_walk(self.walk[0], self.seeds))

    @cached_property
    def kept(self) -> DataFrame:
        return thread_ops.first_seed_per_anchor(self.thread_roles())

    def first_touch(self) -> DataFrame:
        """First-touch report with its internal ``post_key``, ``reply_id``, ``seed_ord`` and ``chain_end``."""
        return thread_ops.thread_report(
            thread_ops.first_touch_pairs(self.kept), self.store, self.rules, keep=("seed_ord", "chain_end")
        )

    def first_support(self) -> DataFrame:
        return thread_ops.thread_report(
            thread_ops.first_support_pairs(self.kept), self.store, self.rules, keep=("seed_ord", "chain_end")
        )

    def unanswered(self) -> DataFrame:
        return thread_ops.unanswered_messages(self.export, self.members, self.store, self.tombstones)


def public(report: DataFrame, columns) -> DataFrame:
    """Project a report to its public columns."""
    return report.select(*[F.col(c) for c in columns])
