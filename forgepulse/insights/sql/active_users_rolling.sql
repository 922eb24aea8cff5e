-- uses: clean_events, january_hours
SELECT
    days.date,
    count(DISTINCT user_id) FILTER (seen.date = days.date) AS daily_users,
    count(DISTINCT user_id) AS weekly_users,
    count(DISTINCT user_id) FILTER (first_date = days.date) AS new_users
FROM (SELECT DISTINCT date FROM january_hours) AS days
LEFT JOIN (
    SELECT DISTINCT user_id, date, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM clean_events
) AS seen ON seen.date BETWEEN days.date - 6 AND days.date
GROUP BY days.date
