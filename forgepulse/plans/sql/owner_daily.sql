-- uses: repo_daily
SELECT
    date,
    CASE WHEN contains(repo_name, '/') THEN split_part(repo_name, '/', 1) END AS owner_name,
    count(DISTINCT repo_id) AS num_repos,
    sum(num_stars)::BIGINT AS num_stars,
    sum(num_forks)::BIGINT AS num_forks,
    sum(num_issues_created)::BIGINT AS num_issues_created,
    sum(num_prs_created)::BIGINT AS num_prs_created
FROM repo_daily
GROUP BY ALL
