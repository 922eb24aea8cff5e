-- uses: january_hours
WITH labelled AS (
    SELECT
        january_hours.*,
        CASE
            WHEN size_bytes IS NULL THEN 'no_file'
            WHEN size_bytes = 0 THEN 'empty_file'
            WHEN file_name NOT IN (SELECT file_name FROM raw_events) THEN 'no_rows'
        END AS reason
    FROM january_hours LEFT JOIN landed_files USING (file_name)
),
numbered AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER (ORDER BY date, hour_of_day) AS good_hours
    FROM labelled
)
SELECT * EXCLUDE (good_hours), (count(*) OVER (PARTITION BY good_hours))::INTEGER AS gap_hours
FROM numbered
WHERE reason IS NOT NULL
