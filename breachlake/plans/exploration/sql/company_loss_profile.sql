-- uses: silver_master
SELECT
    company_name,
    count(*) AS incidentes,
    count(direct_loss_usd) AS with_loss,
    sum(direct_loss_usd) AS perda_total_usd,
    median(direct_loss_usd) AS perda_mediana_usd,
    count(DISTINCT attack_vector_primary) AS vectors,
    first(attack_vector_primary ORDER BY same_vector DESC, attack_vector_primary) AS top_vector
FROM (
    SELECT *, count(attack_vector_primary) OVER (PARTITION BY company_name, attack_vector_primary) AS same_vector
    FROM silver_master
)
WHERE company_name IS NOT NULL
GROUP BY company_name
