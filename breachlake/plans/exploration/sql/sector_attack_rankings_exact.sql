-- uses: silver_master
WITH summarized AS (
    SELECT
        industry_primary,
        attack_vector_primary,
        count(incident_id) AS incidentes,
        median(direct_loss_usd) AS perda_mediana_usd,
        median(downtime_hours) AS downtime_mediano_horas
    FROM silver_master
    GROUP BY ALL
)
SELECT
    *,
    if(
        industry_primary IS NULL OR perda_mediana_usd IS NULL,
        NULL,
        dense_rank() OVER (PARTITION BY industry_primary ORDER BY perda_mediana_usd DESC NULLS LAST)
    )::INT AS rank_perda_no_setor
FROM summarized
