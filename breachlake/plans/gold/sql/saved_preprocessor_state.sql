-- uses: train_statistics, train_categories
WITH fitted (column_name, statistic, fitted_value) AS (
    SELECT
        column_name,
        unnest(['lower_cap', 'upper_cap', 'median', 'scale']),
        unnest([lower_cap, upper_cap, capped_median, capped_scale])
    FROM train_statistics
    WHERE column_name IN ('company_revenue_usd', 'employee_count')
    UNION ALL
    SELECT column_name, unnest(['median', 'scale']), unnest([median, scale])
    FROM train_statistics
    WHERE column_name IN ('price_7d_before', 'volume_avg_30d_baseline', 'pre_incident_volatility_30d')
    UNION ALL
    SELECT column_name, 'mode', mode
    FROM train_statistics
    WHERE regexp_matches(column_name, '^is_|^earnings_|^flag_|_estimated$')
)
SELECT column_name, statistic, '' AS category, fitted_value FROM fitted
UNION ALL
SELECT column_name, 'category', category, place
FROM train_categories
WHERE column_name IN ('industry_primary', 'data_source_type', 'data_type')
