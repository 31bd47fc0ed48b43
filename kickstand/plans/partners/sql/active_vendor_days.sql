SELECT * FROM $partner_kpis WHERE NOT (gmv_rides = 0 AND gmv_pass = 0)
