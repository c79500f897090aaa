-- The raw incidents with NaN as null.
SELECT * REPLACE (
    if(isnan(company_revenue_usd), NULL, company_revenue_usd) AS company_revenue_usd,
    if(isnan(employee_count), NULL, employee_count) AS employee_count,
    if(isnan(data_compromised_records), NULL, data_compromised_records) AS data_compromised_records,
    if(isnan(downtime_hours), NULL, downtime_hours) AS downtime_hours,
    if(isnan(quality_score), NULL, quality_score) AS quality_score
)
FROM incidents_master
