WITH uncorrected AS $project_attribution_scope
SELECT scope, row_id, replace(page_title, ' - Example', '') AS page_title, source, medium, channel FROM $corrected
