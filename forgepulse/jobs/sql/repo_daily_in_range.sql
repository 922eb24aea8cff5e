-- uses: repo_daily
SELECT * FROM repo_daily WHERE date BETWEEN DATE '2024-01-05' AND DATE '2024-01-20'
