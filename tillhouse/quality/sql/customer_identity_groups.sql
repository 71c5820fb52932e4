WITH RECURSIVE pairs AS (
    SELECT DISTINCT cell(customer_id) AS account, cell(customer_unique_id) AS person
    FROM (SELECT * FROM raw_customers UNION ALL SELECT * FROM revised_customer_lines)
    WHERE account IS NOT NULL AND person IS NOT NULL
), reach(person, origin) AS (
    SELECT person, person FROM pairs
    UNION
    SELECT b.person, origin
    FROM reach
    JOIN pairs AS a ON a.person = reach.person
    JOIN pairs AS b ON b.account = a.account
    WHERE origin < b.person
), members AS (
    SELECT person, min(origin) AS group_id FROM reach GROUP BY person
), sizes AS (
    SELECT group_id, count(DISTINCT person) AS group_persons, count(DISTINCT account) AS group_accounts
    FROM members JOIN pairs USING (person)
    GROUP BY group_id
)
SELECT person AS customer_unique_id, group_id, group_persons, group_accounts
FROM members JOIN sizes USING (group_id)
