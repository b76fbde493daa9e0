"""Incremental loads of day-partitioned order tables from cart events that arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import utc_day
from tillworks.operators.joins import lookup_join, union_by_name
from tillworks.operators.replay import EVENT_ORDER, position
from tillworks.operators.requests import build_web_cart_events
from tillworks.sources.arrivals import PendingFiles
from tillworks.sources.folders import materialize
from tillworks.sources.schemas import SCHEMAS
from tillworks.sources.snapshots import SnapshotWriter
from tillworks.sources.tables import Source


class OrderLoad:
    """An incremental load that appends new cart events to the target's journal table.

    ``history`` holds all events, new and existing, of the sessions in this load. Only checkouts at
    or after each session's first new event are recomputed, and only their partitions are rewritten.
    """

    def __init__(self, snapshot: SnapshotWriter, journal_table: str, events: DataFrame):
        self._snapshot, self._redone = snapshot, None
        events = events.select(*SCHEMAS["cart_events"].names)
        if journal_table not in snapshot:
            self.history = snapshot.append(journal_table, events)
            return
        events = materialize(events)
        sessions = events.select("session_id").distinct()
        existing = materialize(
            lookup_join(snapshot.read(journal_table), sessions, "session_id", "semi")
        )
        new_events = snapshot.append(
            journal_table, events.join(existing, ["session_id", *EVENT_ORDER], "anti")
        )
        self.history = union_by_name(new_events, existing)
        first_new = new_events.groupBy("session_id").agg(
            F.min(position()).alias("first_new")
        )
        checkouts = self.history.where(F.col("op") == "checkout")
        self._redone = materialize(
            lookup_join(checkouts, first_new, "session_id", "inner")
            .where(position() >= F.col("first_new"))
            .select(*EVENT_ORDER, utc_day().alias("day"))
        )

    @classmethod
    def of_app(
        cls, snapshot: SnapshotWriter, source: Source, table_name: str
    ) -> "OrderLoad":
        """Create a load from app and kiosk events logged since ``table_name`` was last loaded."""
        pending_files = PendingFiles(snapshot, table_name, source, cart_events=None)
        pending_files.record(snapshot)
        return cls(snapshot, f"{table_name}_journal", pending_files.rows("cart_events"))

    @classmethod
    def of_web(
        cls, snapshot: SnapshotWriter, source: Source, table_name: str
    ) -> "OrderLoad":
        """Create a load from requests and logouts logged since ``table_name`` was last loaded."""
        pending_files = PendingFiles(
            snapshot, table_name, source, requests=None, account_events=None
        )
        pending_files.record(snapshot)
        events = build_web_cart_events(
            pending_files.rows("requests"), pending_files.rows("account_events")
        )
        return cls(snapshot, f"{table_name}_journal", events)

    def publish(
        self, table_name: str, df: DataFrame, time_col: str = "ts"
    ) -> DataFrame:
        """Merge rows for the checkouts in ``history`` into a table and return the full table."""
        output = df.withColumn("day", utc_day(time_col))
        affected_days = []
        if self._redone is not None:
            affected_days = self._redone.agg(F.collect_set("day")).first()[0]
            existing = self._snapshot.read(table_name).where(
                F.col("day").isin(affected_days)
            )
            output = union_by_name(
                lookup_join(output, self._redone, EVENT_ORDER, "semi"),
                lookup_join(existing, self._redone, EVENT_ORDER, "anti"),
            )
        self._snapshot.replace_partitions(
            table_name, output, "day", emptied=affected_days
        )
        return self._snapshot.read(table_name).drop("day")
