SELECT r.row_no, r.company, m.company AS suggestion
FROM (SELECT * FROM $resolved_recipients ANTI JOIN oper_metrics USING (company)) AS r
LEFT JOIN (SELECT company, count(*) AS n FROM oper_metrics GROUP BY company) AS m
    ON regexp_extract_all(lower(r.company), '[\p{L}\p{N}]') = regexp_extract_all(lower(m.company), '[\p{L}\p{N}]')
QUALIFY row_number() OVER (PARTITION BY r.company ORDER BY m.n DESC, m.company) = 1
