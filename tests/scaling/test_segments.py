"""User behaviour features are aggregated in tasks with a bounded input size."""

from pagetide.models.segments import audience_segments
from tests.support import hit


def test_duplicates_are_detected_in_small_tasks(site, stored, noise, reading_tasks):
    hits_df = stored([hit(session_id=noise()) for _ in range(500)])
    assert reading_tasks(hits_df, lambda: audience_segments(hits_df, site)) > 10
