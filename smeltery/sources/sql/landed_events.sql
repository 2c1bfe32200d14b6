-- One event per line of the loadable files.
SELECT *, ${event_fields}
FROM (SELECT *, ${json_object} AS doc FROM (${file_lines}) WHERE is_loadable)
