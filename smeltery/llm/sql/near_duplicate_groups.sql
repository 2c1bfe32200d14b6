WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY 1, 2),
links AS MATERIALIZED (
  SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reachable(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reachable USING (doc_id) GROUP BY 1, 2
