-- Each text in a date column that is a valid date, with the instant that it names.
WITH texts (text) AS (
    SELECT unnest([*COLUMNS('_(date|at)$')]) FROM incidents_master
    UNION SELECT unnest([created_at, updated_at]) FROM financial_impact
    UNION SELECT unnest([created_at, updated_at]) FROM market_impact
    UNION SELECT unnest([incident_date, discovery_date, disclosure_date, created_at, updated_at]) FROM incident_updates
)
SELECT text, try_strptime(text, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%SZ']) AS instant
FROM texts
WHERE year(instant) >= 1 AND text IN (strftime(instant, '%Y-%m-%d'), strftime(instant, '%Y-%m-%dT%H:%M:%SZ'))
