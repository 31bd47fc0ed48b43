WITH dated AS (
    SELECT * EXCLUDE (row_no), try_strptime(report_date, ['%Y-%m-%d', '%d.%m.%Y'])::DATE AS day
    FROM report_history
    WHERE report_date IN (strftime(day, '%Y-%m-%d'), strftime(day, '%d.%m.%Y'))
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated
)
SELECT day, count(report_date) AS sheet_rows, count(*) FILTER (contains(report_date, '.')) AS misdated_rows,
       sheet_rows - count(DISTINCT dated) FILTER (report_date IS NOT NULL) AS repeated_rows,
       CASE WHEN sheet_rows = 0 THEN 'missing'
            WHEN misdated_rows > 0 THEN 'misdated'
            WHEN repeated_rows > 0 THEN 'repeated'
       END AS issue
FROM calendar LEFT JOIN dated USING (day)
GROUP BY day
HAVING issue IS NOT NULL
