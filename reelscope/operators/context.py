"""The derived frames one query plan shares, built lazily from the snapshot table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators import derived, scoring


@dataclass
class Derived:
    """Snapshot table plus the configuration tables the dashboard reads.

    Each property is a lazy DataFrame; nothing runs until an action.
    """

    snapshots: DataFrame
    owner_qm: DataFrame | None = None
    model_config: DataFrame | None = None

    @cached_property
    def latest(self) -> DataFrame:
        """Latest row per post.

        Consumers prune it to the columns they need.  The medians read a narrow
        copy (post, handle, views); within it AQE reuses one shuffle for the
        several branches of the median, so the snapshot window runs once for
        the medians and once for the consumer's own columns.
        """
        return derived.post_latest(self.snapshots)

    @cached_property
    def medians(self) -> DataFrame:
        return derived.account_median(self.latest)

    @cached_property
    def current(self) -> DataFrame:
        return derived.account_current(self.snapshots)

    @cached_property
    def tags(self) -> DataFrame:
        return derived.vertical_current(self.snapshots)

    @cached_property
    def timeline(self) -> DataFrame:
        return derived.views_timeline(self.snapshots)

    def _owner_qm(self) -> DataFrame:
        if self.owner_qm is None:
            raise ValueError("this query needs the owner-to-manager map")
        return self.owner_qm

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.scored_posts(self.latest, self.medians, self.current, self.tags, self._owner_qm())

    @cached_property
    def context(self) -> DataFrame:
        """Latest posts with tm, curr_vert and qm but no median join."""
        return scoring.post_context(self.latest, self.current, self.tags, self._owner_qm())

    def active_config(self) -> DataFrame:
        if self.model_config is None:
            raise ValueError("this query needs the creator configuration")
        return self.model_config.where(F.col("is_active"))

    @classmethod
    def from_store(cls, store, owner_qm: DataFrame | None = None, model_config: DataFrame | None = None) -> Derived:
        """Derived frames read from a table store's last refresh, for dashboards.

        The four derived tables are committed together, so the frames always
        belong to one refresh.
        """
        return cls.stored(
            store.read("post_latest"),
            store.read("account_median"),
            store.read("account_current"),
            store.read("vertical_current"),
            store.read("snapshots"),
            owner_qm,
            model_config,
        )

    @classmethod
    def stored(cls, latest: DataFrame, medians: DataFrame, current: DataFrame, tags: DataFrame,
               snapshots: DataFrame, owner_qm: DataFrame | None = None,
               model_config: DataFrame | None = None) -> Derived:
        """Use derived tables read from storage instead of recomputing them."""
        d = cls(snapshots, owner_qm, model_config)
        d.__dict__.update(latest=latest, medians=medians, current=current, tags=tags)
        return d
