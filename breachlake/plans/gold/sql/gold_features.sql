-- uses: fitted_rows
SELECT
    incident_id,
    update_id,
    split,
    coalesce(list_position(
        ['phishing', 'ddos', 'malware', 'trojan', 'data_breach', 'supply_chain', 'backdoor', 'apt', 'ransomware'],
        attack_vector_primary
    ), 0) - 1 AS attack_vector_primary,
    coalesce(list_position(['unknown', 'suspected', 'probable', 'confirmed'], attribution_confidence), 0) - 1
        AS attribution_confidence,
    coalesce(list_position(['micro', 'pequena', 'media', 'grande'], porte_empresa), 0) - 1 AS porte_empresa,
    list_filter(
        ['industry_primary_' || industry_primary, 'data_source_type_' || data_source_type, 'data_type_' || data_type],
        lambda name: places[name] > 0
    ) AS one_hot,
    (
        least(greatest(coalesce(company_revenue_usd, revenue.capped_median), revenue.lower_cap), revenue.upper_cap)
        - revenue.capped_median
    ) / revenue.capped_scale AS company_revenue_usd,
    (
        least(greatest(coalesce(employee_count, staff.capped_median), staff.lower_cap), staff.upper_cap)
        - staff.capped_median
    ) / staff.capped_scale AS employee_count,
    (coalesce(price_7d_before, price.median) - price.median) / price.scale AS price_7d_before,
    (coalesce(volume_avg_30d_baseline, volume.median) - volume.median) / volume.scale AS volume_avg_30d_baseline,
    (coalesce(pre_incident_volatility_30d, volatility.median) - volatility.median) / volatility.scale
        AS pre_incident_volatility_30d,
    coalesce(is_public_company::INT, fit['is_public_company'].mode) AS is_public_company,
    coalesce(incident_date_estimated::INT, fit['incident_date_estimated'].mode) AS incident_date_estimated,
    coalesce(earnings_announcement_within_7d::INT, fit['earnings_announcement_within_7d'].mode)
        AS earnings_announcement_within_7d,
    flag_ransomware,
    flag_atribuicao_conhecida,
    ano_incidente,
    mes_incidente,
    trimestre_incidente,
    confidence_tier,
    flag_alto_impacto
FROM (
    SELECT
        *,
        fit['company_revenue_usd'] AS revenue,
        fit['employee_count'] AS staff,
        fit['price_7d_before'] AS price,
        fit['volume_avg_30d_baseline'] AS volume,
        fit['pre_incident_volatility_30d'] AS volatility
    FROM fitted_rows
)
