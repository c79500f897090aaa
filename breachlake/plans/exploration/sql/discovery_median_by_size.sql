-- uses: silver_incidents
SELECT
    porte_empresa,
    place,
    count(dias_ate_descoberta) AS incidentes,
    median(dias_ate_descoberta::DOUBLE) AS median_days,
    round_even(median_days, 0)::BIGINT || ' dias' AS median_label
FROM (VALUES ('micro', 1), ('pequena', 2), ('media', 3), ('grande', 4)) AS bands (porte_empresa, place)
LEFT JOIN silver_incidents USING (porte_empresa)
GROUP BY porte_empresa, place
