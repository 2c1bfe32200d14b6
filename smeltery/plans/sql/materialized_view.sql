SELECT *, 'Revenue and volume by event type' AS view_comment FROM (${early_summary})
