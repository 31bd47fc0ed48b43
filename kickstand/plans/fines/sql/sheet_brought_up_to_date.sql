SELECT * FROM $republished_sheet_rows
UNION ALL
SELECT * FROM $report_as_published WHERE "Date" NOT IN (SELECT report_date FROM report_history)
