-- uses: clean_events
SELECT
    date,
    CASE WHEN regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(\d|1\d|2[0-3])\.json\.gz')
        THEN (try_cast(left(file_name, 10) AS DATE) - date)::INTEGER
    END AS days_late,
    count(*) AS event_count,
    count(DISTINCT file_name) AS file_count
FROM clean_events
GROUP BY ALL
