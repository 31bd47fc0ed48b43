SELECT vendor_code, company, inn FROM orgs JOIN $vendor_tax_ids USING (vendor_oid)
