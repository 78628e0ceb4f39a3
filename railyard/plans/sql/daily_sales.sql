-- over: enrich_tickets
SELECT date_of_purchase, CAST(sum(price) AS DECIMAL(24, 2)) AS sales,
       avg(CAST(sum(price) AS DOUBLE)) OVER () AS mean_daily_sales
FROM enrich_tickets WHERE date_of_purchase IS NOT NULL GROUP BY 1
