WITH cohorts AS (
    SELECT customer_unique_id,
           min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM person_sales
    GROUP BY customer_unique_id
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since,
       count(DISTINCT customer_unique_id) AS active_persons,
       cohort_size,
       active_persons / cohort_size AS retention,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue
FROM person_sales
JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
