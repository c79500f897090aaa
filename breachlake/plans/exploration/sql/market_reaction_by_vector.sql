-- uses: silver_master
SELECT
    attack_vector_primary,
    count(*) AS incidentes,
    count(*) FILTER (flag_queda_acentuada = 1) AS sharp_drops,
    avg(flag_queda_acentuada) AS sharp_drop_share,
    median(abnormal_return_1d) AS median_return_1d,
    avg(aumento_volatilidade) AS mean_volatility_change,
    median(days_to_price_recovery) FILTER (days_to_price_recovery >= 0) AS median_recovery_days
FROM silver_master
WHERE attack_vector_primary IS NOT NULL AND flag_queda_acentuada IS NOT NULL
GROUP BY attack_vector_primary
