-- uses: repo_daily_in_range
SELECT
    date,
    sum(num_stars)::BIGINT AS num_stars,
    sum(num_forks)::BIGINT AS num_forks,
    sum(num_issues_created)::BIGINT AS num_issues_created,
    sum(num_prs_created)::BIGINT AS num_prs_created
FROM repo_daily_in_range
GROUP BY date
ORDER BY date
