SELECT dt, company, vendor_code, gmv_rides, gmv_pass, gmv_total FROM $partner_kpis
