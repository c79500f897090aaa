-- uses: train_fitted_imputation, train_statistics
SELECT
    incident_id,
    split,
    (company_revenue_usd - fit['company_revenue_usd'].median) / fit['company_revenue_usd'].scale AS company_revenue_usd,
    (employee_count - fit['employee_count'].median) / fit['employee_count'].scale AS employee_count,
    (price_7d_before - fit['price_7d_before'].median) / fit['price_7d_before'].scale AS price_7d_before,
    (volume_avg_30d_baseline - fit['volume_avg_30d_baseline'].median) / fit['volume_avg_30d_baseline'].scale
        AS volume_avg_30d_baseline,
    (pre_incident_volatility_30d - fit['pre_incident_volatility_30d'].median) / fit['pre_incident_volatility_30d'].scale
        AS pre_incident_volatility_30d
FROM (
    SELECT *, (SELECT map(list(column_name), list(train_statistics)) FROM train_statistics) AS fit
    FROM train_fitted_imputation
)
