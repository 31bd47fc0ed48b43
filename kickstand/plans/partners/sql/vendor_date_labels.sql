SELECT company, vendor_code,
       CASE WHEN count(*) = 1 THEN min(dt)::VARCHAR ELSE min(dt) || ' - ' || max(dt) END AS date_label
FROM $partner_kpis
GROUP BY ALL
