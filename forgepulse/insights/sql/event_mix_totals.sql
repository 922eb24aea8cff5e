-- uses: clean_events
SELECT
    CASE grouping(date, event_type, action)
        WHEN 0 THEN 'action' WHEN 1 THEN 'type' WHEN 3 THEN 'day' ELSE 'all'
    END AS grain,
    date,
    event_type,
    action,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM clean_events
GROUP BY ROLLUP (date, event_type, action)
HAVING count(*) > 0
