WITH months AS (
    SELECT month_start, "year", "month", "quarter", month_name,
           count(*) AS item_count,
           count(DISTINCT order_id) AS order_count,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
           CAST(sum(payment_value) FILTER (nth = 1) AS DECIMAL(18, 2)) AS paid
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS nth FROM sales)
    GROUP BY ALL
)
SELECT m.* EXCLUDE (month_start),
       CAST(sum(m.revenue) OVER (PARTITION BY m."year" ORDER BY m."month") AS DECIMAL(18, 2))
           AS year_to_date,
       CAST(m.revenue - p.revenue AS DOUBLE) / CAST(nullif(p.revenue, 0) AS DOUBLE) AS growth
FROM months AS m
LEFT JOIN months AS p ON p.month_start + INTERVAL 1 MONTH = m.month_start
