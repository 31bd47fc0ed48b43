SELECT "Date" FROM $fine_report INTERSECT SELECT report_date FROM report_history
