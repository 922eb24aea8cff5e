-- uses: repo_daily_in_range
SELECT
    row_number() OVER (ORDER BY sum(num_stars) DESC, repo_id, repo_name)::INTEGER
        AS rank_no,
    repo_id,
    repo_name,
    sum(num_stars)::BIGINT AS num_stars
FROM repo_daily_in_range
WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
GROUP BY repo_id, repo_name
QUALIFY rank_no <= 20
