SELECT * FROM $project_attribution_scope
QUALIFY row_number() OVER (
    PARTITION BY scope, page_title, event_date, source, medium, page_referrer, channel
    ORDER BY pulled_ts DESC, row_id DESC) = 1
