-- uses: silver_master
WITH confidences AS (
    SELECT incident_id AS id, first(attribution_confidence ORDER BY row_no) AS raw FROM incidents_master GROUP BY id
),
ransom_sources AS (
    SELECT incident_id AS id, coalesce(first(ransom_source ORDER BY row_no), 'nao_aplicavel') AS filled
    FROM financial_impact
    GROUP BY id
),
refilled AS (
    SELECT silver_master.* REPLACE (
        if(confidences.raw IS NULL, 'nao_informado', attribution_confidence) AS attribution_confidence,
        ransom_sources.filled AS ransom_source
    )
    FROM silver_master
    JOIN confidences ON confidences.id IS NOT DISTINCT FROM incident_id
    LEFT JOIN ransom_sources ON ransom_sources.id IS NOT DISTINCT FROM incident_id
)
SELECT
    * EXCLUDE (
        country_hq, industry_primary, industry_secondary, attributed_group, ransom_source, sector_index,
        disclosure_date, quality_score, quality_grade, review_flag, updated_at, dias_ate_divulgacao,
        ransom_paid_usd, insurance_payout_usd, total_loss_usd, total_loss_method, total_loss_lower_bound,
        total_loss_upper_bound, inflation_adjusted_usd, updated_at_fin, proporcao_seguro, flag_resgate_pago,
        price_30d_after, abnormal_return_30d, car_0_to_30, car_0_to_90, t_statistic_30d, p_value_30d,
        days_to_price_recovery, updated_at_mkt
    ),
    lower(regexp_replace(
        COLUMNS('^(?:country_hq|industry_.*|attributed_group|ransom_source|sector_index)$'),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    )) AS "\0",
    dayname(incident_date) AS dia_semana_incidente
FROM refilled
