-- uses: silver_master
SELECT
    coalesce(sector_name, industry_primary) AS setor,
    count(*) AS incidentes,
    count(*) FILTER (ransom_paid_usd > 0) AS ransoms_paid,
    ransoms_paid / incidentes AS paid_share,
    coalesce(sum(ransom_paid_usd) FILTER (ransom_paid_usd > 0), 0) AS paid_usd,
    avg(proporcao_seguro) AS mean_proporcao_seguro
FROM silver_master LEFT JOIN sector_names ON industry_code = industry_primary
WHERE flag_ransomware = 1 AND flag_resgate_pago IS NOT NULL AND industry_primary IS NOT NULL
GROUP BY setor
