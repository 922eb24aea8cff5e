-- uses: clean_events, clean_backfill_events
WITH sent AS (
    SELECT * EXCLUDE (file_name) FROM (FROM clean_events UNION ALL FROM clean_backfill_events)
)
SELECT DISTINCT * FROM sent WHERE event_id IS NOT NULL
UNION ALL
SELECT * FROM sent WHERE event_id IS NULL
