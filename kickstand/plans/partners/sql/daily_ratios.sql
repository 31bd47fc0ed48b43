SELECT dt, company, vendor_code, rides_by_oper, rides_by_user, gmv_by_oper, avail_by_oper FROM $partner_kpis
