-- uses: repo_daily, refreshed_repo_daily
SELECT
    n.*,
    CASE
        WHEN o.date IS NULL THEN 'inserted'
        WHEN (n.num_stars, n.num_forks, n.num_issues_created, n.num_prs_created)
            = (o.num_stars, o.num_forks, o.num_issues_created, o.num_prs_created) THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM refreshed_repo_daily n
LEFT JOIN repo_daily o
    ON n.date = o.date
    AND n.repo_id IS NOT DISTINCT FROM o.repo_id
    AND n.repo_name IS NOT DISTINCT FROM o.repo_name
