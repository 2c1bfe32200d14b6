SELECT object_key, run_id,
       CASE WHEN run_id IS NULL THEN 'pending'
            WHEN object_key NOT LIKE '%.json' THEN 'not_json'
            WHEN landed_ts > started_ts THEN 'landed_mid_run'
            ELSE 'processed'
       END AS verdict
FROM landing_files
LEFT JOIN (SELECT * FROM refresh_runs WHERE job_name = 'on_file' AND outcome = 'success')
    ON finished_ts >= landed_ts
WHERE object_key LIKE 'incoming/%'
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY finished_ts, run_id) = 1
