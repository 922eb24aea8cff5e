-- uses: dated_events
SELECT
    file_name,
    count(*) AS raw_rows,
    count(*) FILTER (event_type IS NULL) AS no_type,
    count(*) FILTER (event_type IS NOT NULL AND date IS NULL) AS bad_date,
    count(*) FILTER (parsed) AS parsed_rows,
    count(*) FILTER (parsed AND user_id IS NULL) AS null_user_ids,
    count(*) FILTER (parsed AND repo_id IS NULL) AS null_repo_ids
FROM (SELECT *, event_type IS NOT NULL AND date IS NOT NULL AS parsed FROM dated_events)
GROUP BY file_name
