-- uses: clean_events
WITH RECURSIVE spread AS (
    SELECT DISTINCT user_id, repo_id, repo_id AS least_id, false AS settled
    FROM clean_events
    WHERE event_type = 'PullRequestEvent' AND action = 'opened'
        AND user_id IS NOT NULL AND repo_id IS NOT NULL
        AND NOT ends_with(coalesce(user_login, ''), '[bot]')
    UNION ALL
    SELECT user_id, repo_id, lowered, bool_and(lowered = least_id) OVER ()
    FROM (
        SELECT
            *,
            least(
                min(least_id) OVER (PARTITION BY user_id), min(least_id) OVER (PARTITION BY repo_id)
            ) AS lowered
        FROM spread
        WHERE NOT settled
    )
)
SELECT
    unnest(list(DISTINCT repo_id)) AS repo_id,
    least_id AS component_id,
    count(DISTINCT repo_id) AS component_repos,
    count(DISTINCT user_id) AS component_users
FROM spread
WHERE settled
GROUP BY least_id
