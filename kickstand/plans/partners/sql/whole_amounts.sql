SELECT dt, company, vendor_code,
       round_even(COLUMNS(['gmv_rides', 'cash', 'paid_bonus', 'free_bonus', 'gmv_pass', 'gmv_total']), 0)::BIGINT
FROM $partner_kpis
