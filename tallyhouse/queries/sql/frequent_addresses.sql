SELECT address, count(*) AS deliveries
FROM fct_order_deliveries
WHERE address IS NOT NULL
GROUP BY address
HAVING 1000 * count(*) >= (SELECT count(address) FROM fct_order_deliveries)
