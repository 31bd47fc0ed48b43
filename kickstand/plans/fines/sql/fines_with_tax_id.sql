SELECT vendor_code, payment_id, company, inn FROM $distinct_fines JOIN $documented_vendors USING (vendor_code)
