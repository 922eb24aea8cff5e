-- uses: repo_daily
SELECT min(date) AS date_min, max(date) AS date_max FROM repo_daily
