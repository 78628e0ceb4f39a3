SELECT *, CAST(count(*) AS BIGINT) AS copies FROM ticket_sales GROUP BY ALL HAVING count(*) > 1
