-- uses: silver_master
SELECT
    attack_vector_primary,
    count(*) AS incidentes,
    count(direct_loss_usd) AS with_loss,
    median(downtime_hours) AS downtime_mediano_horas,
    median(direct_loss_usd) AS perda_mediana_usd,
    format('${:,}', round_even(median(direct_loss_usd), 0)::BIGINT) AS perda_label
FROM silver_master
WHERE attack_vector_primary IS NOT NULL
GROUP BY attack_vector_primary
