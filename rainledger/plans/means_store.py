"""Persisted yearly means, updated incrementally from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators import changes, yearly
from rainledger.sources.outputs import Outputs


class MeansStore:
    """The yearly ``means`` table in an output directory and the state needed to update it.

    On the first run, the archive is aggregated into ``day_sums``, with one row per station-month.
    Later runs derive the means from those sums and ``amendments``, which holds the winning change
    per key. All three tables are partitioned by station bucket, and a refresh reads only the
    affected buckets.
    """

    def __init__(self, outputs: Outputs):
        self.day_sums = outputs.keyed_table("day_sums")
        self.amendments = outputs.keyed_table("amendments")
        self.means = outputs.keyed_table("yearly_means")

    def fill(self, archive: DataFrame) -> None:
        """Initialise the day sums and means from the archive, unless the means already exist."""
        if not self.means.exists():
            self.day_sums.replace(changes.day_sums(archive))
            means = changes.archived_means(self.day_sums.read())
            self.means.replace(means.withColumn("refreshed", F.lit(False)))

    def record(self, change_feed: DataFrame) -> DataFrame:
        """Resolve changes against stored amendments, then upsert and return the winner per key."""
        prcp_changes = yearly.select_element(change_feed)
        return self.amendments.upsert(
            changes.winners(prcp_changes, self.amendments.read(near=prcp_changes))
        )

    def refresh(self, resolved_changes: DataFrame) -> None:
        """Update, insert or delete the means of station-years affected by the resolved changes.

        Means are recomputed rather than adjusted, so a refresh is idempotent and safe to retry.
        """
        affected_keys = resolved_changes.select(*changes.STATION_YEAR).distinct()
        amendments = self.amendments.read(near=resolved_changes).join(
            affected_keys, changes.STATION_YEAR, "left_semi"
        )
        updated_means = changes.refreshed_means(
            self.day_sums.read(near=resolved_changes), amendments
        )
        self.means.upsert(updated_means.withColumn("refreshed", F.lit(True)))
