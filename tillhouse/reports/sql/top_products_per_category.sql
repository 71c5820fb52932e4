SELECT "year",
       category_english,
       CAST(row_number() OVER (
           PARTITION BY "year", category_english ORDER BY sum(revenue) DESC, product_id
       ) AS INTEGER) AS place,
       product_id,
       count(*) AS item_count,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
FROM sales
GROUP BY "year", category_english, product_id
QUALIFY place <= 10
