-- uses: timed_events
WITH stars AS (
    SELECT repo_id, user_id, min(event_time) AS star_at
    FROM timed_events
    WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
),
forks AS (
    SELECT repo_id, user_id, min(event_time) AS fork_at
    FROM timed_events JOIN stars USING (repo_id, user_id)
    WHERE event_type = 'ForkEvent' AND event_time >= star_at
    GROUP BY ALL
),
prs AS (
    SELECT repo_id, user_id, min(event_time) AS pr_at
    FROM timed_events JOIN forks USING (repo_id, user_id)
    WHERE event_type = 'PullRequestEvent' AND action = 'opened' AND event_time >= fork_at
    GROUP BY ALL
)
SELECT repo_id, count(*) AS starred, count(fork_at) AS then_forked, count(pr_at) AS then_opened_pr
FROM stars LEFT JOIN forks USING (repo_id, user_id) LEFT JOIN prs USING (repo_id, user_id)
GROUP BY repo_id
