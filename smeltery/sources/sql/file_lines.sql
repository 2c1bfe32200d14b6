-- The non-blank lines of every landed file.
SELECT *
FROM (
    SELECT object_key, landed_ts, object_key LIKE 'incoming/%.json' AS is_loadable,
           unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(body, '\r?\n') AS lines FROM landing_files)
)
WHERE NOT regexp_full_match(text, '[ \t]*')
