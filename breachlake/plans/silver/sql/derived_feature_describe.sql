-- uses: silver_financial, silver_market
WITH features (column_name, x) AS (
    SELECT 'proporcao_seguro', proporcao_seguro FROM silver_financial
    UNION ALL SELECT 'flag_resgate_pago', flag_resgate_pago FROM silver_financial
    UNION ALL SELECT 'flag_queda_acentuada', flag_queda_acentuada FROM silver_market
    UNION ALL SELECT 'aumento_volatilidade', aumento_volatilidade FROM silver_market
)
SELECT
    column_name,
    count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS maximum
FROM features
GROUP BY column_name
