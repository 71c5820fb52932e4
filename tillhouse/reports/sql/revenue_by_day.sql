SELECT d.full_date,
       d.day_of_week,
       d.is_weekend,
       count(order_id) AS item_count,
       count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(coalesce(sum(s.revenue), 0)) OVER (ORDER BY d.full_date ROWS 6 PRECEDING)
            AS DECIMAL(18, 2)) AS revenue_7d
FROM dim_date AS d
LEFT JOIN sales AS s ON s.full_date = d.full_date
WHERE d.full_date BETWEEN (SELECT min(full_date) FROM sales) AND (SELECT max(full_date) FROM sales)
GROUP BY d.full_date, d.day_of_week, d.is_weekend
