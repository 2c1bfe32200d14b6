-- The column `text` if it is one JSON object, otherwise null.
CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END
