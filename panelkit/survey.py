"""The shared front half of every job over landed replies, built lazily from one folder.

``Survey(spark, folder)`` names the intermediate tables once (status, accepted replies,
decoded replies, data rows, cells) so each job composes the ones it needs; nothing runs until
a job's result is acted on.

Jobs that use the decoded data in several branches pass ``materialized=True``: the accepted
replies (one row per request) and the decoded replies (one row per accepted reply, bodies already
parsed) are then computed once and checkpointed to the shared folder, so JSON is parsed once and
every later branch starts from files rather than from the raw replies.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import decode, landing, profile
from panelkit.sources import tables
from panelkit.storage import materialize, materialize_snapshots


class Survey:
    def __init__(self, spark: SparkSession, folder: str, replies: DataFrame | None = None,
                 materialized: bool = False, prefixes: list[str] | None = None):
        self.spark = spark
        self.folder = folder
        self._replies = replies
        self.materialized = materialized
        self.prefixes = prefixes

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.materialized else df

    @cached_property
    def replies(self) -> DataFrame:
        if self._replies is not None:
            return self._replies
        return tables.read_replies(self.spark, self.folder, self.prefixes)

    @cached_property
    def status(self) -> DataFrame:
        return self._keep(landing.reply_status(self.replies))

    @cached_property
    def accepted(self) -> DataFrame:
        return self._keep(landing.accepted_replies(self.status))

    @cached_property
    def bodies(self) -> DataFrame:
        return landing.accepted_bodies(self.replies, self.accepted)

    def _decoded(self, bodies: DataFrame) -> DataFrame:
        """Replies decoded; when materialized, stored by snapshot, with what follows from a header worked out once
        for all replies that share it."""
        if not self.materialized:
            return decode.decoded_replies(bodies)
        parsed = materialize_snapshots(decode.parsed_replies(bodies))
        return parsed.drop("header").join(F.broadcast(materialize(decode.headers(parsed))), "layout")

    @cached_property
    def decoded(self) -> DataFrame:
        return self._decoded(self.bodies)

    def as_of(self, before: str, earlier: Survey | None = None, by: str = "landed_at") -> Survey:
        """The survey as it stood when only replies with a time ``by`` before that one (UTC) were there. Replies are
        decoded once for all such views, also those that later ones replaced.

        What ``earlier``, another view, knows of the snapshots whose accepted replies are the same is taken over."""
        time = F.to_timestamp(F.lit(f"{before}+00:00"))
        current = (F.col(by) < time) & (F.col(f"{by}_next").isNull() | (F.col(f"{by}_next") >= time))
        view = Survey(self.spark, self.folder, materialized=self.materialized)
        view.accepted = self._keep(self.usable.where(current).drop("landed_at_next", "requested_at_next"))
        view.decoded = self.decoded_usable.where(current)
        if earlier is not None:
            view._take_over(earlier)
        return view

    def _take_over(self, earlier: Survey) -> None:
        """Work out headers and profile of changed snapshots only; the others are those of ``earlier``."""
        now, then = (s.accepted.select(*profile.SNAPSHOT, "response_id") for s in (self, earlier))
        changed = now.exceptAll(then).unionAll(then.exceptAll(now)).select(*profile.SNAPSHOT).distinct()
        inside = profile.in_snapshots((r.prefix, r.year) for r in changed.collect())
        part = Survey(self.spark, self.folder, materialized=self.materialized)
        part.accepted, part.decoded = self.accepted.where(inside), self.decoded.where(inside)
        self.layouts = self._keep(earlier.layouts.where(~inside).unionByName(part.layouts))
        self.snapshot_profile = self._keep(earlier.snapshot_profile.where(~inside).unionByName(part.snapshot_profile))

    @cached_property
    def usable(self) -> DataFrame:
        """Every usable reply, and until when it was its request's accepted one."""
        return self._keep(landing.usable_replies(self.status))

    @cached_property
    def decoded_usable(self) -> DataFrame:
        """Every usable reply decoded, whether it is a request's accepted one or not."""
        return self._decoded(landing.accepted_bodies(self.replies, self.usable))

    @cached_property
    def rows(self) -> DataFrame:
        return decode.data_rows(self.decoded)

    @cached_property
    def cells(self) -> DataFrame:
        return decode.cells(self.rows)

    @cached_property
    def layouts(self) -> DataFrame:
        """(prefix, year, layout, entries) of every distinct header."""
        return self._keep(profile.layouts(self.decoded))

    @cached_property
    def snapshot_profile(self) -> DataFrame:
        """Types, cell counts and lead-reply column of every snapshot variable, in one pass."""
        return self._keep(profile.snapshot_profile(self.decoded, self.accepted, self.layouts))

    @cached_property
    def schema(self) -> DataFrame:
        """(prefix, year, variable, lead_col_no) for every snapshot."""
        return self.snapshot_profile.select("prefix", "year", "variable", "lead_col_no")

    @cached_property
    def types(self) -> DataFrame:
        return self.snapshot_profile.drop("lead_col_no")

    def panel_plan(self):
        from panelkit.operators.panel import PanelPlan

        return PanelPlan(self.accepted, self.schema, self.rows, self.layouts, self.types, materialized=self.materialized)

    def groups(self) -> DataFrame:
        return tables.read_groups(self.spark, self.folder)

    def labels(self) -> DataFrame:
        return tables.read_labels(self.spark, self.folder)

    def listing(self) -> DataFrame:
        return tables.read_listing(self.spark, self.folder)
