-- uses: fitted_rows, train_fitted_imputation
SELECT
    filled.incident_id,
    filled.split,
    list_filter(
        [
            'industry_primary_' || filled.industry_primary,
            'attack_vector_primary_' || attack_vector_primary,
            'attribution_confidence_' || attribution_confidence,
            'data_type_' || data_type,
            'data_source_type_' || filled.data_source_type,
            'porte_empresa_' || porte_empresa
        ],
        lambda name: places[name] >= 0
    ) AS one_hot,
    filled.is_public_company::INT AS is_public_company,
    filled.incident_date_estimated::INT AS incident_date_estimated,
    filled.earnings_announcement_within_7d::INT AS earnings_announcement_within_7d,
    flag_ransomware,
    flag_atribuicao_conhecida,
    filled.company_revenue_usd,
    filled.employee_count,
    filled.price_7d_before,
    filled.volume_avg_30d_baseline,
    filled.pre_incident_volatility_30d,
    coalesce(ano_incidente, fit['ano_incidente'].median) AS ano_incidente,
    coalesce(mes_incidente, fit['mes_incidente'].median) AS mes_incidente,
    coalesce(trimestre_incidente, fit['trimestre_incidente'].median) AS trimestre_incidente,
    coalesce(confidence_tier, fit['confidence_tier'].median) AS confidence_tier,
    flag_alto_impacto
FROM train_fitted_imputation AS filled
JOIN fitted_rows AS raw ON raw.incident_id IS NOT DISTINCT FROM filled.incident_id AND raw.split = filled.split
