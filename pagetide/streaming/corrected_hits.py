"""Deduplicates incoming hits and stores them with corrected attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pagetide.functions.attribution import SESSION_SCOPE
from pagetide.functions.events import arrived_late, has_event_date
from pagetide.operators.joins import union_by_name
from pagetide.operators.traffic import correct_traffic
from pagetide.sources.schemas import DATE, HITS, TEXT, schema
from pagetide.streaming.job import StreamJob, with_received_date
from pagetide.streaming.state import AppendLog

CORRECTED_HITS = StructType([*HITS, *schema(source=TEXT, medium=TEXT, channel=TEXT)])
QUARANTINED_HITS = StructType([*CORRECTED_HITS, *schema(received_date=DATE)])


class CorrectedHits(StreamJob):
    """Appends hits to a date-partitioned table, however late they are. Hits without an event date are quarantined."""

    @property
    def _store(self) -> AppendLog:
        return self.log("store", CORRECTED_HITS, "event_date", stragglers=arrived_late)

    @property
    def _quarantine(self) -> AppendLog:
        return self.log("quarantine", QUARANTINED_HITS, "received_date")

    def process(self, hits: DataFrame, batch_id: int) -> None:
        with self.unseen(hits, batch_id, *hits.drop("event_id").columns) as new_hits:
            corrected_hits = correct_traffic(new_hits, SESSION_SCOPE, self.site)
            self._store.add(corrected_hits.filter(has_event_date()), batch_id)
            self._quarantine.add(
                with_received_date(corrected_hits.filter(~has_event_date())), batch_id
            )

    def result(self) -> DataFrame:
        """Return the hits from both tables, with a `quarantined` flag."""
        valid_hits = self._store.read()
        quarantined_hits = self._quarantine.read().drop("received_date")
        return union_by_name(
            [
                valid_hits.withColumn("quarantined", lit(False)),
                quarantined_hits.withColumn("quarantined", lit(True)),
            ]
        )
