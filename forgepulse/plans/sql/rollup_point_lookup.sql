-- uses: repo_daily
SELECT * FROM repo_daily WHERE date = DATE '2024-01-30' AND repo_id = 70001
