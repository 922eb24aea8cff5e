-- uses: january_hours
SELECT *, median(raw_rows::DOUBLE) OVER (PARTITION BY hour_of_day) AS median_rows
FROM (
    SELECT file_name, hour_of_day, count(*) AS raw_rows
    FROM raw_events JOIN january_hours USING (file_name)
    GROUP BY ALL
)
QUALIFY raw_rows < median_rows / 2
