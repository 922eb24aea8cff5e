-- The 744 hours of January 2024.
SELECT
    start::DATE AS date,
    hour(start)::INTEGER AS hour_of_day,
    strftime(start, '%Y-%m-%d-%-H.json.gz') AS file_name
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-01', INTERVAL 1 HOUR) AS hours (start)
