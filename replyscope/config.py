"""Reporting rules: brand accounts, marker patterns, the reporting window and link formats.

The rules come from two small configuration tables (``brand_accounts`` and
``marker_rules``). They are read once per job into a frozen ``Rules`` object and
turned into column expressions, so the work itself stays on the executors. They
describe accounts and signatures, not traffic, and do not grow with it; repeated
rows are dropped before they are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Public link formats of the two channels.
MESSAGE_LINK_PREFIX = "http://chirp.example.com/"
MESSAGE_LINK_MIDDLE = "/status/"
WALL_LINK_PREFIX = "https://wall.example.com/permalink.php?id="
WALL_LINK_MIDDLE = "&v=wall&story_fbid="

# The wall reports count posts from this instant to the run time, both inclusive.
WALL_WINDOW_START = datetime(2014, 10, 1, tzinfo=UTC)
DEFAULT_RUN_TIME = datetime(2024, 3, 15, tzinfo=UTC)

# Uses of marker patterns. Thread messages are support messages if they carry an
# ``is_support`` marker; the other four uses become the report flags.
FLAG_USES = ("agent_a", "agent_b", "escalated", "care_team")
SUPPORT_USE = "is_support"


@dataclass(frozen=True)
class Marker:
    channel: str
    use: str
    pattern: str
    case_sensitive: bool


@dataclass(frozen=True)
class Rules:
    thread_brand_ids: tuple[int, ...]
    thread_brand_names: tuple[str, ...]
    wall_page_id: str | None
    wall_support_id: str | None
    markers: tuple[Marker, ...] = field(default_factory=tuple)
    window_start: datetime = WALL_WINDOW_START
    run_time: datetime = DEFAULT_RUN_TIME

    def patterns(self, channel: str, use: str | None = None) -> list[tuple[str, bool]]:
        return [
            (m.pattern, m.case_sensitive)
            for m in self.markers
            if m.channel == channel and (use is None or m.use == use)
        ]

    def with_run_time(self, run_time: datetime) -> "Rules":
        return replace(self, run_time=run_time)


def as_utc(time: datetime) -> datetime:
    """The instant a report bound stands for; a time without a zone is UTC, wherever the job is started."""
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def load_rules(brand_accounts: DataFrame, marker_rules: DataFrame | None = None, run_time: datetime | None = None) -> Rules:
    """Read the configuration tables into ``Rules``; jobs that tag no texts need no marker rules."""
    accounts = brand_accounts.select("account_id", "channel", "screen_name", "role").distinct().collect()
    markers = []
    if marker_rules is not None:
        rules = marker_rules.groupBy("channel", "use", "pattern", "case_sensitive").agg(F.min("rule_no").alias("rule_no"))
        markers = rules.collect()
    thread = [r for r in accounts if r["channel"] == "thread" and r["account_id"] is not None]
    page = sorted(str(r["account_id"]) for r in accounts if r["channel"] == "wall" and r["role"] == "page")
    support = sorted(str(r["account_id"]) for r in accounts if r["channel"] == "wall" and r["role"] == "support")
    ordered = sorted(markers, key=lambda r: (r["rule_no"] is None, r["rule_no"]))
    return Rules(
        thread_brand_ids=tuple(sorted({int(r["account_id"]) for r in thread})),
        thread_brand_names=tuple(sorted({r["screen_name"] for r in thread if r["screen_name"] is not None})),
        wall_page_id=page[0] if page else None,
        wall_support_id=support[0] if support else None,
        markers=tuple(
            Marker(r["channel"], r["use"], r["pattern"], bool(r["case_sensitive"]))
            for r in ordered
            if r["pattern"] is not None
        ),
        run_time=run_time or DEFAULT_RUN_TIME,
    )
