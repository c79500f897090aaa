-- uses: silver_master
WITH variables AS (
    SELECT * FROM unnest([
        'downtime_hours', 'data_compromised_records', 'direct_loss_usd', 'company_revenue_usd', 'employee_count',
        'dias_ate_descoberta', 'dias_ate_divulgacao', 'recovery_cost_usd', 'regulatory_fine_usd', 'flag_alto_impacto'
    ]) WITH ORDINALITY AS listed (name, place)
),
observations AS (
    SELECT [
        downtime_hours, data_compromised_records, direct_loss_usd, company_revenue_usd, employee_count,
        dias_ate_descoberta, dias_ate_divulgacao, recovery_cost_usd, regulatory_fine_usd, flag_alto_impacto
    ] AS x
    FROM silver_master
)
SELECT
    a.name AS variable_a,
    b.name AS variable_b,
    count(x) AS n,
    if(count(DISTINCT x[a.place]) > 1 AND count(DISTINCT x[b.place]) > 1, corr(x[a.place], x[b.place]), NULL) AS r
FROM variables AS a
JOIN variables AS b ON b.place < a.place
LEFT JOIN observations ON x[a.place] IS NOT NULL AND x[b.place] IS NOT NULL
GROUP BY a.name, b.name
