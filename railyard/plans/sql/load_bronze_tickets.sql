-- over: bronze_tickets
SELECT * FROM bronze_tickets
