SELECT * FROM vendor_invoice_cost WHERE is_open
