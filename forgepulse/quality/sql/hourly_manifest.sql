SELECT
    start::DATE AS date,
    hour(start)::INTEGER AS hour_of_day,
    strftime(start, '%Y-%m-%d-%-H.json.gz') AS file_name,
    strftime(start, 'https://archive.example/%Y-%m-%d-%-H.json.gz') AS url
FROM (
    SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS start
    FROM (
        SELECT DISTINCT date_trunc('month', try_cast(left(file_name, 10) AS TIMESTAMP)) AS first_day
        FROM landed_files
        WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(\d|1\d|2[0-3])\.json\.gz')
    )
)
