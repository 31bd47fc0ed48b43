SELECT m.*, coalesce(gmv_pass, 0) AS gmv_pass
FROM $daily_metric_totals AS m LEFT JOIN $daily_pass_totals USING (dt, vendor_code)
