SELECT dt, company, vendor_code,
       replace(format('{:,.0f}', gmv_total::DOUBLE), ',', ' ') AS gmv_total,
       replace(format('{:,}', paid_rides), ',', ' ') AS paid_rides,
       replace(format('{:,.2f}', coalesce(gmv_by_oper, 0)), ',', ' ') AS gmv_by_oper,
       replace(format('{:,.2f}', coalesce(avail_by_oper * 100, 0)), ',', ' ') AS avail_percent
FROM $partner_kpis
