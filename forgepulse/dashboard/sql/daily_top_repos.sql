-- uses: repo_daily
SELECT
    date,
    metric,
    row_number() OVER (PARTITION BY date, metric ORDER BY amount DESC, repo_id, repo_name)::INTEGER
        AS rank_no,
    repo_id,
    repo_name,
    amount
FROM repo_daily
UNPIVOT (amount FOR metric IN (num_stars, num_forks, num_issues_created, num_prs_created))
WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND amount > 0
QUALIFY rank_no <= 20
