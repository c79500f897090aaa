-- uses: fitted_rows
WITH limited AS (
    SELECT
        incident_id,
        split,
        company_revenue_usd AS revenue,
        employee_count AS staff,
        CASE
            WHEN revenue < fit['company_revenue_usd'].lower_cap THEN fit['company_revenue_usd'].lower_cap
            WHEN revenue > fit['company_revenue_usd'].upper_cap THEN fit['company_revenue_usd'].upper_cap
        END AS revenue_limit,
        CASE
            WHEN staff < fit['employee_count'].lower_cap THEN fit['employee_count'].lower_cap
            WHEN staff > fit['employee_count'].upper_cap THEN fit['employee_count'].upper_cap
        END AS staff_limit
    FROM fitted_rows
    WHERE split IS NOT NULL
)
SELECT
    incident_id,
    split,
    coalesce(revenue_limit, revenue) AS company_revenue_usd,
    coalesce(staff_limit, staff) AS employee_count,
    revenue_limit IS NOT NULL AS revenue_capped,
    staff_limit IS NOT NULL AS employees_capped
FROM limited
