-- uses: silver_master
SELECT
    incident_id, company_name, company_revenue_usd, country_hq, industry_primary, industry_secondary, employee_count,
    is_public_company, stock_ticker, incident_date, incident_date_estimated, attack_vector_primary,
    attack_vector_secondary, attack_chain, attributed_group, attribution_confidence, data_type, systems_affected,
    data_source_primary, data_source_secondary, data_source_type, confidence_tier, notes, ano_incidente, mes_incidente,
    trimestre_incidente, flag_ransomware, porte_empresa, flag_atribuicao_conhecida, flag_alto_impacto,
    direct_loss_method, ransom_source, cpi_index_used, price_7d_before, volume_avg_30d_baseline, sector_index,
    earnings_announcement_within_7d, pre_incident_volatility_30d
FROM silver_master
