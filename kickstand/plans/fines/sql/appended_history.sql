-- An empty history takes the whole batch.
SELECT * FROM $report_as_published
