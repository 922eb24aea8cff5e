-- The dashboard requests with their defaults filled in.
-- uses: date_bounds
SELECT
    request_id,
    CASE WHEN start_date IS NULL OR end_date IS NULL THEN date_min ELSE start_date END
        AS range_start,
    CASE WHEN start_date IS NULL OR end_date IS NULL THEN date_max ELSE end_date END AS range_end,
    coalesce(top_n, 20) AS top_n
FROM dashboard_requests, date_bounds
