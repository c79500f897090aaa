-- uses: silver_incidents
WITH predicted AS (
    SELECT
        flag_alto_impacto = 1 AS actual,
        unnest(['always_low', 'always_high', 'ransomware_rule', 'large_company_rule']) AS model,
        unnest([false, true, attack_vector_primary = 'ransomware', employee_count >= 5000]) IS TRUE AS prediction
    FROM silver_incidents
)
SELECT
    model,
    count(*) FILTER (NOT actual AND NOT prediction) AS tn,
    count(*) FILTER (NOT actual AND prediction) AS fp,
    count(*) FILTER (actual AND NOT prediction) AS fn,
    count(*) FILTER (actual AND prediction) AS tp,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM predicted
GROUP BY model
