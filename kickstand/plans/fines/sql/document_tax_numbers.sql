SELECT vendor_oid, inn FROM $vendor_tax_ids
