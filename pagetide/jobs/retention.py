"""Enforces a retention period on stored hits by erasing the ids of inactive users while keeping their traffic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, isnull, when

from pagetide.functions.times import start_of_day
from pagetide.jobs.landing import HitStore
from pagetide.jobs.retried_hits import MergedHitStore
from pagetide.operators.joins import Lookup
from pagetide.session import small_tasks
from pagetide.sources import scratch
from pagetide.sources.partitioned import collect_distinct_days

RETENTION_DAYS = 60
_ID_COLUMNS = ("user_id", "session_id")


def expire_inactive_users(
    store: HitStore | MergedHitStore,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Set expired user and session ids to null and return the `changed_hits` count per `event_date`.

    The cutoff is the start of the day `retention_days` before `run_date`. Ids are erased for users whose hits all
    precede the cutoff, and from anonymous hits before it. A single recent hit retains a user's entire history.

    Only affected partitions are rewritten, and their previous files are deleted. The job is idempotent and can be rerun
    after an interruption. Re-ingesting the original hits with `HitStore.land` does not restore their ids, but merging
    them as retries does, until the next run.
    """
    if retention_days < 0:
        raise ValueError("The retention period can't be negative.")
    with small_tasks(store.spark):
        return _erase_expired_ids(store, run_date - timedelta(retention_days))


def _erase_expired_ids(
    store: HitStore | MergedHitStore, cutoff_date: date
) -> DataFrame:
    is_before_cutoff = col("event_ts") < start_of_day(cutoff_date)
    is_anonymous = isnull("user_id")
    all_hits = store.everything()
    users = (
        all_hits.filter(~is_anonymous)
        .groupBy("user_id")
        .agg(bool_and(is_before_cutoff).alias("gone"))
    )
    expired_users = Lookup.of(users.filter("gone").select("user_id"))

    def flag_for_erasure(hits: DataFrame) -> DataFrame:
        should_erase = col("expired") | (
            is_anonymous & is_before_cutoff & col("session_id").isNotNull()
        )
        return expired_users.flag(hits, "user_id", "expired").withColumn(
            "erase", should_erase
        )

    def erase_ids(hits: DataFrame) -> DataFrame:
        return flag_for_erasure(hits).withColumns(
            {name: when(~col("erase"), col(name)) for name in _ID_COLUMNS}
        )

    candidate_hits = all_hits.filter(is_before_cutoff).dropna("all", subset=_ID_COLUMNS)
    affected_hits = flag_for_erasure(candidate_hits).filter("erase")
    change_counts = scratch.save(
        affected_hits.groupBy("event_date").agg(count("*").alias("changed_hits"))
    )
    store.revise(collect_distinct_days(change_counts), erase_ids)
    return change_counts
