SELECT *, replace(page_title, ' - Example', '') AS page, floor(engagement_duration / 60)::BIGINT AS whole_minutes,
    printf('%d:%02d', whole_minutes, round_even(engagement_duration - 60 * whole_minutes, 0)::INT)
        AS avg_engagement_duration
FROM $engagement_per_user
