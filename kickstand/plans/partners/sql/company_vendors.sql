SELECT DISTINCT company, vendor_code FROM $daily_metric_totals
