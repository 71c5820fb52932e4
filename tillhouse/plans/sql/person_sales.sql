SELECT f.*,
       price + freight_value AS revenue,
       full_date,
       CAST(date_trunc('month', full_date) AS DATE) AS month_start,
       category_english
FROM fact_resolved_customers AS f
JOIN dim_date ON date_key = order_date_key
JOIN product_members USING (product_id)
