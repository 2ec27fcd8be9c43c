"""Only views close in time to a goal event from the same user reach the join."""

from datetime import timedelta

from pagetide.streaming import behaviour
from tests.support import hit, collect_sorted_rows


def test_views_outside_goal_windows_are_filtered_out_before_join(
    spark, site, tmp_path, stored, monkeypatch
):
    input_counts = []
    original_join = behaviour.salted_join
    monkeypatch.setattr(
        behaviour,
        "salted_join",
        lambda df, *args: input_counts.append(df.count()) or original_join(df, *args),
    )
    job = behaviour.ViewToGoal(spark, str(tmp_path), site)
    goal = hit(timedelta(minutes=30), event_name=site.form_goal)
    job.process(
        stored(
            [
                goal,
                hit(timedelta(hours=-3)),
                *(hit(user_id=user_id) for user_id in range(1000)),
            ]
        ),
        0,
    )
    assert sum(input_counts) == 1
    assert collect_sorted_rows(job.result(), "goal_event_id", "seconds_before") == [
        (goal["event_id"], 1800)
    ]
