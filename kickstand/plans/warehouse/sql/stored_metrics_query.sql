SELECT * FROM $metrics_by_type WHERE company_type = 'Franchise'
