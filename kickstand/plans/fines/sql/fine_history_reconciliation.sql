WITH published AS (
    SELECT "Date", Vendor, count(*) AS n, count(*) - count(Fine) AS unreadable, sum(Fine) AS fine
    FROM $sheet_rows GROUP BY ALL
), computed AS (
    SELECT "Date", Vendor, count(*) AS n, sum(Fine) AS fine FROM $fine_report GROUP BY ALL
)
SELECT "Date", Vendor,
       coalesce(p.n, 0) AS published_rows, coalesce(unreadable, 0) AS unreadable_rows,
       coalesce(p.fine, 0)::DECIMAL(28, 2) AS published_fine,
       coalesce(c.n, 0) AS computed_rows, coalesce(c.fine, 0)::DECIMAL(28, 2) AS computed_fine,
       (computed_fine - published_fine)::DECIMAL(28, 2) AS difference,
       CASE WHEN c.n IS NULL THEN 'only_published'
            WHEN p.n IS NULL THEN 'only_computed'
            WHEN difference = 0 AND unreadable = 0 THEN 'equal'
            ELSE 'differs'
       END AS status
FROM published AS p FULL JOIN computed AS c USING ("Date", Vendor)
WHERE "Date" IN (SELECT "Date" FROM published INTERSECT SELECT "Date" FROM computed)
