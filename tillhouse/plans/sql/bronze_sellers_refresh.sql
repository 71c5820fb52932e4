WITH split AS (
    SELECT line_no, csv_text,
           regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|),', 1) AS parts
    FROM revised_sellers_csv
    WHERE csv_text <> ''
), judged AS (
    -- A record is well-formed when its fields, put together again, give the record.
    SELECT line_no,
           len(parts) > 4 OR array_to_string(parts, ',') <> csv_text AS malformed,
           [CASE WHEN malformed THEN NULL
                 WHEN starts_with(part, '"') THEN replace(part[2:-2], '""', '"')
                 ELSE part
            END FOR part IN parts] AS fields
    FROM split
), named AS (
    SELECT line_no, fields[1] AS id, fields[2] AS zip, fields[3] AS city, fields[4] AS state, malformed
    FROM judged
)
SELECT line_no,
       cell(id) AS seller_id,
       cell(zip) AS seller_zip_code_prefix,
       cell(city) AS seller_city,
       cell(state) AS seller_state,
       malformed
FROM named
