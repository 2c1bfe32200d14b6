-- Each id's highest revision.
SELECT * FROM event_revisions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision_id DESC) = 1
