-- uses: user_daily
SELECT * FROM user_daily WHERE date BETWEEN DATE '2024-01-05' AND DATE '2024-01-20'
