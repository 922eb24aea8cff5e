-- uses: january_hours
SELECT
    file_name,
    CASE WHEN landed THEN 'skipped' WHEN first_success IS NULL THEN 'failed' ELSE 'fetched' END
        AS status,
    CASE WHEN NOT landed THEN first_success END AS fetched_run,
    CASE WHEN landed THEN 0 ELSE coalesce(first_success, 3) END AS requests
FROM (SELECT *, file_name IN (SELECT file_name FROM landed_files) AS landed FROM january_hours)
LEFT JOIN (
    SELECT split_part(url, '/', -1) AS file_name, min(run_no) AS first_success
    FROM fetch_responses
    WHERE run_no BETWEEN 1 AND 3 AND http_status < 400 AND error_text IS NULL
    GROUP BY ALL
) USING (file_name)
