-- over: silver_tickets
SELECT * FROM silver_tickets
