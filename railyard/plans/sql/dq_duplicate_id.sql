-- over: silver_tickets
SELECT min(transaction_id) AS transaction_id, CAST(count(*) AS BIGINT) AS rows
FROM silver_tickets GROUP BY upper(rtrim(transaction_id, ' '))
HAVING count(*) > 1 OR upper(rtrim(min(transaction_id), ' ')) IS NULL
