SELECT company, vendor_code, date_label, count(*) OVER vendor AS n_days, gmv_rides, gmv_pass, paid_rides, fleet_work,
       NOT (gmv_rides = 0 AND gmv_pass = 0) AS active
FROM $partner_kpis JOIN $vendor_date_labels USING (company, vendor_code)
WINDOW vendor AS (PARTITION BY company, vendor_code)
QUALIFY dt = min(dt) OVER vendor
