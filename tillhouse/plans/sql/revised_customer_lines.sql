SELECT *, CAST(NULL AS INTEGER) AS export_no
FROM revised_customers
