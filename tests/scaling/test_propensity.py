"""Sessions are summarized in tasks with a bounded input size."""

from pagetide.models.propensity import conversion_propensity
from tests.support import MONDAY_NOON, hit


def test_hits_are_sorted_in_small_tasks(site, stored, noise, reading_tasks):
    hits_df = stored([hit(session_id=noise()) for _ in range(500)])
    assert (
        reading_tasks(
            hits_df, lambda: conversion_propensity(hits_df, site, MONDAY_NOON.date())
        )
        > 10
    )
