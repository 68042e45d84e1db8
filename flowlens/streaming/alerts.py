"""Streaming threshold alerts and notifications against a periodically reloaded rule table.

Each micro-batch decodes its metric messages and matches them with the rule
snapshot current at the batch's start: the snapshot is reloaded through the
loader once it is older than the refresh period (a minute by default), and a
failed reload keeps the previous snapshot.  The snapshot is a dimension
table: small, broadcast after a size check, so the metric side is never
shuffled for the match.  Alerts go into ``batch_id=<n>`` folders with
overwrite, so a replayed batch rewrites its own alerts.

Alerts name every value above a threshold.  Notifications are for people: one
when a host first exceeds a rule's threshold, one when it is back.  How things
stood before a batch is in the notifications of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.operators.rules import RefreshingSnapshot, rule_matches, rule_versions, threshold_alerts, threshold_changes
from flowlens.plans.metrics import decode_messages, field_rows


def start_alert_stream(spark: SparkSession, messages: DataFrame, rules_loader: Callable[[], DataFrame],
                       out_path: str, checkpoint: str, refresh_s: float = 60.0,
                       trigger: dict | None = None, snapshot: RefreshingSnapshot | None = None) -> StreamingQuery:
    """Start the alert stream; ``rules_loader`` returns the rule history table."""
    rules = snapshot or RefreshingSnapshot(rules_loader, refresh_s)
    decoded = decode_messages(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions = rule_versions(rules.current())
        fields = field_rows(batch.filter("valid").select(
            "partition", "offset", "timestamp", "name", "event_ms", "field", "tags"))
        threshold_alerts(fields, versions).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = (decoded.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("metric_alerts"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


NOTIFICATION_COLUMNS = ["partition", "offset", "timestamp", "rule_id", "host_ip", "event", "value", "threshold", "level", "webhook"]
NOTIFICATION_SCHEMA = ("partition int, offset bigint, timestamp timestamp, rule_id string, host_ip string, event string, "
                       "value double, threshold double, level string, webhook string, batch_id bigint")


def read_notifications(spark: SparkSession, out_path: str) -> DataFrame:
    """All notifications written so far, for the sender."""
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(out_path)


def start_notification_stream(spark: SparkSession, messages: DataFrame, rules_loader: Callable[[], DataFrame],
                              out_path: str, checkpoint: str, refresh_s: float = 60.0, trigger: dict | None = None,
                              snapshot: RefreshingSnapshot | None = None) -> StreamingQuery:
    """Write a notification whenever a host crosses a rule's threshold.

    ``messages`` come in time order from one micro-batch to the next.
    """
    rules = snapshot or RefreshingSnapshot(rules_loader, refresh_s)
    decoded = decode_messages(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fields = field_rows(batch.filter("valid").select(
            "partition", "offset", "timestamp", "name", "event_ms", "field", "tags"))
        matched = rule_matches(fields, rule_versions(rules.current()))
        earlier = read_notifications(batch.sparkSession, out_path).where(F.col("batch_id") < batch_id) if batch_id else None
        changes = threshold_changes(matched, earlier=earlier)
        changes.select(NOTIFICATION_COLUMNS).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = (decoded.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName("metric_notifications"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
