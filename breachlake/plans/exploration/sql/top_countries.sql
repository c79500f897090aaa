-- uses: silver_incidents
SELECT (row_number() OVER (ORDER BY count(*) DESC, country_hq))::INT AS place, country_hq, count(*) AS incidentes
FROM silver_incidents
WHERE country_hq IS NOT NULL
GROUP BY country_hq
QUALIFY place <= 10
