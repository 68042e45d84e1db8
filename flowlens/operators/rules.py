"""Versioned alert rules: validity intervals, per-minute snapshots, threshold matching.

A rule table's history holds one row per version: ``id``, ``changed_at``
(the version holds from then until the next version of the same id),
``deleted`` and the rule fields.  Rules are a dimension table: small next to
the metric stream, so they are broadcast after a size check.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.ordered import previous_in_order, with_bucket
from flowlens.session import materialize

RULE_FIELDS = ["id", "name", "type", "measurement", "expression", "threshold", "level",
               "target_type", "target_id", "webhook"]
BROADCAST_ROW_LIMIT = 1_000_000  # rule versions beyond this are joined by shuffle instead
US_PER_MINUTE = 60_000_000

log = logging.getLogger(__name__)


def rule_versions(history: DataFrame) -> DataFrame:
    """Distinct versions with ``valid_from``/``valid_to`` (µs; ``valid_to`` null for the last).

    Exactly repeated versions count once.  The window runs over the rule
    history, one partition per rule id.
    """
    versions = history.distinct()
    w = Window.partitionBy("id").orderBy("changed_at")
    return versions.select(
        "*",
        F.unix_micros("changed_at").alias("valid_from"),
        F.unix_micros(F.lead("changed_at").over(w)).alias("valid_to"),
    )


def minute_snapshots(versions: DataFrame, first_poll_us: int, last_poll_us: int,
                     period_us: int = US_PER_MINUTE) -> DataFrame:
    """The rules each poll sees: one row per poll time and rule in force.

    A poll at ``T`` sees, per id, the latest version with ``changed_at <= T``
    unless it is deleted.  Each live version is expanded to exactly the polls
    inside its validity interval, so the output is produced without pairing
    every poll with every rule.
    """
    live = versions.filter(~F.col("deleted"))
    first = F.greatest(
        F.lit(first_poll_us),
        F.lit(first_poll_us) + F.ceil((F.col("valid_from") - F.lit(first_poll_us)) / F.lit(period_us)) * F.lit(period_us),
    )
    # Last poll strictly before valid_to.
    end_excl = F.coalesce(F.col("valid_to"), F.lit(last_poll_us + period_us))
    last = F.least(
        F.lit(last_poll_us),
        F.lit(first_poll_us) + (F.ceil((end_excl - F.lit(first_poll_us)) / F.lit(period_us)) - 1) * F.lit(period_us),
    )
    spans = live.select("*", first.cast("bigint").alias("__first"), last.cast("bigint").alias("__last"))
    spans = spans.filter(F.col("__first") <= F.col("__last"))
    polls = spans.select(
        F.explode(F.sequence("__first", "__last", F.lit(period_us).cast("bigint"))).alias("__poll"),
        *RULE_FIELDS,
    )
    return polls.select(F.timestamp_micros("__poll").alias("poll_time"), *RULE_FIELDS)


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.count() <= limit else df


def rule_matches(fields: DataFrame, versions: DataFrame) -> DataFrame:
    """Field values paired with every rule that applies to them and was in force at the last poll.

    Rules are polled at every whole minute, so a message sees the versions
    that held at the start of its minute.

    ``fields``: one row per metric field entry with ``partition, offset,
    timestamp`` (message time), ``name, field, value, host_ip, cluster``.  A
    rule applies when ``type = name``, ``measurement = field`` and its target
    is the host (``machine``) or the cluster (``cluster``), compared as exact
    text.  ``threshold`` is the rule text without surrounding spaces read as
    a number (null when it is not one).  The live rule versions are broadcast
    when they pass the row-count check, so the metric side is never shuffled
    for the match.  Each value is looked up once for its host and once for its cluster.
    """
    webhook = F.col("webhook") if "webhook" in versions.columns else F.lit(None).cast("string")
    live = versions.filter(~F.col("deleted")).select(
        F.col("id").alias("rule_id"), "type", "measurement", "level", webhook.alias("webhook"), "target_type", "target_id",
        F.trim("threshold").try_cast("double").alias("threshold"), "valid_from", "valid_to",
    )
    rules = sized_broadcast(live)
    facts = fields.filter(F.col("value").isNotNull()).withColumn(
        "__poll", F.floor(F.unix_micros("timestamp") / F.lit(US_PER_MINUTE)) * F.lit(US_PER_MINUTE)
    )

    target = lambda kind, column: F.struct(F.lit(kind).alias("target_type"), F.col(column).alias("target_id"))
    facts = facts.select("*", F.inline(F.array(target("machine", "host_ip"), target("cluster", "cluster"))))
    cond = [
        facts["name"] == rules["type"], facts["field"] == rules["measurement"],
        facts["target_type"] == rules["target_type"], facts["target_id"] == rules["target_id"],
        rules["valid_from"] <= facts["__poll"],
        F.coalesce(facts["__poll"] < rules["valid_to"], F.lit(True)),
    ]
    return facts.join(rules, on=cond).select(
        "partition", "offset", "timestamp", "rule_id", "level", "webhook", "host_ip", "field", "value", "threshold"
    )


def threshold_alerts(fields: DataFrame, versions: DataFrame) -> DataFrame:
    """Alerts for field values above the threshold of a rule in force at the last poll.

    Non-numeric thresholds never fire.  See :func:`rule_matches`.
    """
    matched = rule_matches(fields, versions)
    return matched.filter(F.col("value") > F.col("threshold")).select(
        "partition", "offset", "rule_id", "level", "host_ip", "field", "value", "threshold"
    )


def threshold_changes(values: DataFrame, keys: Sequence[str] = ("rule_id", "host_ip"),
                      earlier: DataFrame | None = None) -> DataFrame:
    """The values at which a host first exceeds a rule's threshold, or is first back below it.

    ``values`` are matches of :func:`rule_matches`; those without a host or
    a numeric threshold don't count.  ``event`` is ``firing`` or ``resolved``; they
    alternate per ``keys``, and the first is ``firing``.  ``earlier`` holds such events from before
    ``values``, of which the last of each key says how things stood.  A hot
    host is split by time.
    """
    rows = values.where(F.col("host_ip").isNotNull() & F.col("threshold").isNotNull()).select(
        "*", (F.col("value") > F.col("threshold")).alias("__above"), F.lit(False).alias("__told"))
    if earlier is not None:
        order = F.struct("timestamp", "partition", "offset")
        last = earlier.groupBy(*keys).agg(F.max_by(F.struct("timestamp", "partition", "offset", "event"), order).alias("__l"))
        last = last.select(*keys, "__l.*").withColumn("__above", F.col("event") == "firing").drop("event")
        rows = rows.unionByName(last.withColumn("__told", F.lit(True)), allowMissingColumns=True)
    rows = materialize(with_bucket(rows.withColumn("__t", F.unix_micros("timestamp")), "__t", 60 * US_PER_MINUTE))
    rows = previous_in_order(rows, keys, ["__t", "partition", "offset"], ["__above"], out="__prev")
    changed = ~F.col("__told") & (F.col("__above") != F.coalesce("__prev.__above", F.lit(False)))
    event = F.when(F.col("__above"), "firing").otherwise("resolved")
    return rows.where(changed).withColumn("event", event).drop("__above", "__told", "__t", "_bucket", "__prev")


def days_in_force(versions: DataFrame) -> DataFrame:
    """``(rule_id, day)`` for every UTC day on which a live version of the rule holds.

    Each live version expands to the days its validity interval touches;
    the last version of a rule is taken to hold through ``until_us``.
    """
    live = versions.filter(~F.col("deleted"))
    day_us = 86_400_000_000
    first = F.floor(F.col("valid_from") / F.lit(day_us))
    last = F.floor((F.col("valid_to") - F.lit(1)) / F.lit(day_us))
    spans = live.select(F.col("id").alias("rule_id"), first.alias("__d0"), last.alias("__d1"))
    return spans.select(
        "rule_id", F.explode(F.sequence("__d0", "__d1")).alias("__d")
    ).select("rule_id", F.date_from_unix_date(F.col("__d").cast("int")).alias("day")).distinct()


class RefreshingSnapshot:
    """A dimension table reloaded once it is older than ``period_s``.

    ``current()`` returns the latest snapshot, reloading through ``loader``
    when due; a failed reload is logged and the previous snapshot is kept.
    Snapshots are checkpointed, so a lost executor does not silently re-read
    a newer version mid-batch.  Meant to be called from a ``foreachBatch``
    function, handing each micro-batch the snapshot current at its start.
    """

    def __init__(self, loader: Callable[[], DataFrame], period_s: float = 60.0,
                 clock: Callable[[], float] = time.time):
        self._loader = loader
        self._period = period_s
        self._clock = clock
        self._snapshot: DataFrame | None = None
        self._loaded_at: float | None = None
        self.failures = 0

    def _load(self) -> DataFrame:
        return self._loader().checkpoint(eager=True)

    def current(self) -> DataFrame:
        now = self._clock()
        due = self._loaded_at is None or now - self._loaded_at >= self._period
        if due:
            try:
                self._snapshot = self._load()
                self._loaded_at = now
            except Exception:  # keep serving the last good snapshot
                self.failures += 1
                log.exception("rule reload failed; keeping the previous snapshot")
                if self._snapshot is None:
                    raise
        return self._snapshot
