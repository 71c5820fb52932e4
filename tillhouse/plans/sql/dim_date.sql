SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key,
       full_date,
       CAST(year(full_date) AS INTEGER) AS "year",
       CAST(quarter(full_date) AS INTEGER) AS "quarter",
       CAST(month(full_date) AS INTEGER) AS "month",
       monthname(full_date) AS month_name,
       CAST(week(full_date) AS INTEGER) AS "week",
       dayname(full_date) AS day_of_week,
       isodow(full_date) > 5 AS is_weekend
FROM (
    SELECT CAST(moment AS DATE) AS full_date
    FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(moment)
)
