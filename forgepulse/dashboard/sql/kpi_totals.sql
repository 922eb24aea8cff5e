-- uses: repo_daily_in_range
SELECT
    coalesce(sum(num_stars), 0)::BIGINT AS total_stars,
    coalesce(sum(num_forks), 0)::BIGINT AS total_forks,
    coalesce(sum(num_issues_created), 0)::BIGINT AS issues_created,
    coalesce(sum(num_prs_created), 0)::BIGINT AS prs_created
FROM repo_daily_in_range
