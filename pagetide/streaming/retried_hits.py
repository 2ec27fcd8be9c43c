"""Merges a live stream of hits and their retries into a store with one row per hit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.jobs.retried_hits import MergedHitStore
from pagetide.sources.schemas import HIT_RETRIES
from pagetide.streaming.job import StreamJob


class RetriedHits(StreamJob):
    """Maintains the `MergedHitStore` in the job's folder, which a batch job may already have populated.

    Files of first attempts, which have no `delivery_id`, and files of retries may share the same input directory.
    """

    INPUT = HIT_RETRIES

    def process(self, hits: DataFrame, batch_id: int) -> None:
        MergedHitStore(self.spark, self.folder).merge(hits)

    def result(self) -> DataFrame:
        return MergedHitStore(self.spark, self.folder).read()
