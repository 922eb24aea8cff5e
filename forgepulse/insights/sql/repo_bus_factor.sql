-- uses: dedup_events
WITH people AS (
    SELECT repo_id, user_id, count(*) AS opened
    FROM dedup_events
    WHERE event_type = 'PullRequestEvent' AND action = 'opened'
        AND repo_id IS NOT NULL AND user_id IS NOT NULL
        AND NOT coalesce(ends_with(user_login, '[bot]'), false)
    GROUP BY ALL
),
ranked AS (
    SELECT
        repo_id,
        row_number() OVER busiest_first AS place,
        sum(opened) OVER busiest_first AS covered,
        sum(opened) OVER (PARTITION BY repo_id)::BIGINT AS pull_requests
    FROM people
    WINDOW busiest_first AS (PARTITION BY repo_id ORDER BY opened DESC, user_id)
)
SELECT
    repo_id,
    pull_requests,
    count(*) AS contributors,
    min(place) FILTER (2 * covered > pull_requests) AS bus_factor
FROM ranked
GROUP BY ALL
