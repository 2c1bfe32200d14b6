-- One event per topic record, without replays.
SELECT *, ${event_fields}
FROM (SELECT *, ${json_object} AS doc FROM (SELECT DISTINCT *, payload AS text FROM topic_records))
