-- Per numeric or boolean input: its statistics over the train rows, as they are and after capping and filling.
-- uses: modelling_rows
WITH cells AS (
    SELECT name AS column_name, value[1] AS x
    FROM (
        UNPIVOT (
            SELECT [COLUMNS([
                'company_revenue_usd', 'employee_count', 'price_7d_before', 'volume_avg_30d_baseline',
                'pre_incident_volatility_30d', 'is_public_company', 'incident_date_estimated',
                'earnings_announcement_within_7d', 'flag_ransomware', 'flag_atribuicao_conhecida',
                'ano_incidente', 'mes_incidente', 'trimestre_incidente', 'confidence_tier'
            ])::DOUBLE]
            FROM modelling_rows
            WHERE split = 'train'
        ) ON COLUMNS(*)
    )
),
plain AS (
    SELECT
        column_name,
        quantile_cont(x, 0.25) AS q1,
        median(x) AS median,
        quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_cap,
        q3 + 1.5 * (q3 - q1) AS upper_cap,
        (avg(x) > 0.5)::INT AS mode
    FROM cells
    GROUP BY column_name
),
filled AS (
    SELECT
        plain.*,
        coalesce(x, median) AS filled,
        CASE WHEN x < lower_cap THEN lower_cap WHEN x > upper_cap THEN upper_cap ELSE x END AS capped,
        median(capped) OVER (PARTITION BY column_name) AS capped_median,
        coalesce(capped, capped_median) AS refilled
    FROM cells JOIN plain USING (column_name)
)
SELECT
    * EXCLUDE (filled, capped, refilled),
    coalesce(nullif(quantile_cont(filled, 0.75) - quantile_cont(filled, 0.25), 0), 1 + 0 * min(filled)) AS scale,
    coalesce(nullif(quantile_cont(refilled, 0.75) - quantile_cont(refilled, 0.25), 0), 1 + 0 * min(refilled))
        AS capped_scale
FROM filled
GROUP BY ALL
