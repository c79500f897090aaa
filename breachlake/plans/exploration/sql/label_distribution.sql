-- uses: silver_incidents
SELECT flag_alto_impacto, count(*) AS incidentes, round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 1000 AS share
FROM silver_incidents
GROUP BY flag_alto_impacto
