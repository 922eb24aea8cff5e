-- uses: repo_daily
SELECT
    repo_id,
    first(repo_name ORDER BY date DESC, repo_name DESC)
        FILTER (repo_name IS NOT NULL) AS current_name,
    count(DISTINCT repo_name) AS name_count,
    sum(num_stars)::BIGINT AS num_stars,
    sum(num_forks)::BIGINT AS num_forks,
    sum(num_issues_created)::BIGINT AS num_issues_created,
    sum(num_prs_created)::BIGINT AS num_prs_created
FROM repo_daily
WHERE repo_id IS NOT NULL
GROUP BY repo_id
