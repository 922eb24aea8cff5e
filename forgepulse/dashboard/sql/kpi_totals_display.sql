-- uses: kpi_totals
SELECT
    format('{:,}', total_stars) AS "Total Stars",
    format('{:,}', total_forks) AS "Total Forks",
    format('{:,}', issues_created) AS "Issues Created",
    format('{:,}', prs_created) AS "PRs Created"
FROM kpi_totals
