WITH products AS (
    SELECT product_id,
           CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue,
           sum(sum(revenue)) OVER () AS overall
    FROM sales
    GROUP BY product_id
    HAVING sum(revenue) > 0
)
SELECT product_id,
       row_number() OVER ranking AS place,
       revenue,
       CAST(sum(revenue) OVER ranking AS DECIMAL(18, 2)) AS cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) / CAST(overall AS DOUBLE) AS cumulative_share,
       CASE WHEN (cumulative_revenue - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < overall * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM products
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
