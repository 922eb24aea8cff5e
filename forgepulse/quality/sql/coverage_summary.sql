-- uses: january_hours
SELECT
    date,
    count(*) AS expected_files,
    count(size_bytes) AS available_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS available_bytes,
    coalesce(sum(n) FILTER (size_bytes IS NOT NULL), 0)::BIGINT AS raw_rows,
    count(size_bytes) / count(*) AS coverage
FROM january_hours
LEFT JOIN landed_files USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM raw_events GROUP BY ALL) USING (file_name)
GROUP BY ROLLUP (date)
