-- uses: fitted_rows
SELECT
    incident_id,
    split,
    coalesce(company_revenue_usd, fit['company_revenue_usd'].median) AS company_revenue_usd,
    coalesce(employee_count, fit['employee_count'].median) AS employee_count,
    coalesce(price_7d_before, fit['price_7d_before'].median) AS price_7d_before,
    coalesce(volume_avg_30d_baseline, fit['volume_avg_30d_baseline'].median) AS volume_avg_30d_baseline,
    coalesce(pre_incident_volatility_30d, fit['pre_incident_volatility_30d'].median) AS pre_incident_volatility_30d,
    coalesce(is_public_company, fit['is_public_company'].mode = 1) AS is_public_company,
    coalesce(incident_date_estimated, fit['incident_date_estimated'].mode = 1) AS incident_date_estimated,
    coalesce(earnings_announcement_within_7d, fit['earnings_announcement_within_7d'].mode = 1)
        AS earnings_announcement_within_7d,
    industry_primary,
    data_source_type
FROM fitted_rows
WHERE split IS NOT NULL
