-- A period starts where an id's current address changes; other new addresses get an empty one.
WITH delivered AS (
    SELECT *, 1 AS load_no FROM bronze_customers WHERE export_no <= 1
    UNION ALL
    SELECT *, 2 FROM bronze_customers WHERE export_no <= 2
    UNION ALL
    SELECT *, 3 FROM bronze_customers
    UNION ALL
    SELECT *, 4 FROM bronze_customers(raw_customers := revised_customer_lines)
), sightings AS (
    SELECT customer_id,
           load_no,
           lower(unpadded(customer_city)) AS city,
           upper(unpadded(customer_state)) AS state,
           customer_zip_code_prefix AS zip_prefix,
           max(export_no) AS export_no
    FROM delivered
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY ALL
), dated AS (
    SELECT *, min(load_no) OVER (PARTITION BY customer_id, city, state, zip_prefix) AS first_seen
    FROM sightings
), ranked AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY customer_id, load_no
        ORDER BY export_no DESC NULLS LAST, first_seen DESC, city DESC NULLS LAST,
                 state DESC NULLS LAST, zip_prefix DESC NULLS LAST) AS is_current
    FROM dated
), starts AS (
    SELECT *
    FROM ranked
    WHERE is_current
    QUALIFY lag([city, state, zip_prefix]) OVER (PARTITION BY customer_id ORDER BY load_no)
            IS DISTINCT FROM [city, state, zip_prefix]
)
SELECT customer_id,
       load_no AS from_load,
       lead(load_no) OVER (PARTITION BY customer_id ORDER BY load_no) AS to_load,
       city,
       state,
       zip_prefix
FROM starts
UNION ALL
SELECT customer_id, load_no, load_no, city, state, zip_prefix
FROM ranked
WHERE load_no = first_seen AND NOT is_current
