SELECT * FROM (SELECT DISTINCT dt, company FROM $partner_kpis) LEFT JOIN $numbered_messages USING (dt, company)
