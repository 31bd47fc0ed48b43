SELECT * FROM $fine_report ORDER BY "Date"
