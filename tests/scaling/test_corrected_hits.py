"""Neither replay nor streaming shuffles unique, on-time hits."""

from datetime import timedelta

from pagetide.streaming.corrected_hits import CorrectedHits
from pagetide.streaming.replay import replay
from tests.support import hit, collect_sorted_rows


def test_hits_are_written_once_without_full_shuffle(
    spark, site, tmp_path, stored, noise, shuffled_bytes, any_piece_is_large
):
    hits = [
        hit(event_date=None),
        *(hit(timedelta(seconds=offset), city=noise()) for offset in range(1000)),
    ]
    retries = [
        row | {"received_ts": row["received_ts"] + timedelta(2), "city": None}
        for row in hits[:5]
    ]
    job = CorrectedHits(spark, str(tmp_path), site)
    input_df = stored(hits + hits[:9] + retries)
    assert shuffled_bytes(lambda: replay(job, input_df, deliveries=2)) < 300_000
    assert collect_sorted_rows(job.result(), "event_id", "city") == [
        (row["event_id"], row["city"]) for row in hits
    ]
    assert len(list(tmp_path.glob("store/*/batch_id=*"))) == 2
