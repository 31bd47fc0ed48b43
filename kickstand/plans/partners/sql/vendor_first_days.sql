SELECT * FROM $partner_kpis QUALIFY dt = min(dt) OVER (PARTITION BY company, vendor_code)
