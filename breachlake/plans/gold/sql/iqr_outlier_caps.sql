-- uses: train_statistics, winsorized_features
WITH marks (column_name, split, capped) AS (
    SELECT 'company_revenue_usd', split, revenue_capped FROM winsorized_features
    UNION ALL SELECT 'employee_count', split, employees_capped FROM winsorized_features
)
SELECT
    column_name,
    q1,
    q3,
    lower_cap,
    upper_cap,
    count(*) FILTER (capped AND split = 'train') AS train_outliers_capped,
    count(*) FILTER (capped AND split = 'test') AS test_outliers_capped
FROM train_statistics JOIN marks USING (column_name)
GROUP BY ALL
