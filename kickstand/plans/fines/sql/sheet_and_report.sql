SELECT * FROM $sheet_rows UNION ALL SELECT * FROM $report_as_published
