-- over: enrich_tickets
SELECT railcard, CAST(count(*) AS BIGINT) AS tickets, CAST(sum(price) AS DECIMAL(24, 2)) AS gross_revenue,
       CAST(sum(net_revenue) AS DECIMAL(24, 4)) AS net_revenue,
       100.0 * count_if(peak_hour_flag = 'Peak') / count(*) AS peak_share_pct
FROM enrich_tickets GROUP BY railcard
