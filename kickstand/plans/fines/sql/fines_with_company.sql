SELECT vendor_code, payment_id, vendor_oid, company FROM $distinct_fines JOIN orgs USING (vendor_code)
