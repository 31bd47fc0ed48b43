-- An export loses nothing.
SELECT * FROM $report_as_published
