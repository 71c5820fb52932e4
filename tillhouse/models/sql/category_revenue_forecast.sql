WITH span AS (
    SELECT category_english,
           min(min(month_start)) OVER () AS first_month,
           date_diff('month', first_month, max(max(month_start)) OVER ()) + 1 AS month_count
    FROM sales
    GROUP BY category_english
), series AS (
    SELECT g.category_english, first_month, month_count, n, coalesce(sum(revenue), 0) AS revenue
    FROM (SELECT *, unnest(generate_series(1, month_count)) AS n FROM span) AS g
    LEFT JOIN sales AS s
           ON s.category_english = g.category_english
          AND s.month_start = first_month + to_months(n - 1)
    GROUP BY ALL
), trends AS (
    SELECT category_english, first_month,
           if(month_count = 1, 0, regr_slope(revenue, n)) AS slope,
           avg(revenue) - slope * avg(n) AS intercept,
           unnest(generate_series(month_count + 1, month_count + 3)) AS future
    FROM series
    GROUP BY category_english, first_month, month_count
)
SELECT category_english,
       CAST(first_month + to_months(future - 1) AS DATE) AS month_start,
       slope AS monthly_trend,
       intercept + slope * future AS forecast_revenue
FROM trends
