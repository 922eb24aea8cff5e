-- The stars that have both ids, repeats included.
-- uses: clean_events
SELECT user_id, repo_id, date
FROM clean_events
WHERE event_type = 'WatchEvent' AND user_id IS NOT NULL AND repo_id IS NOT NULL
