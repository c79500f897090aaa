-- uses: source_cells
SELECT
    column_name,
    count(amount) AS n,
    avg(amount) AS mean,
    stddev_samp(amount) AS std,
    min(amount) AS minimum,
    quantile_cont(amount, 0.25) AS q1,
    quantile_cont(amount, 0.5) AS median,
    quantile_cont(amount, 0.75) AS q3,
    max(amount) AS maximum
FROM (
    SELECT column_name, text::DOUBLE AS amount
    FROM source_cells
    WHERE dataset = 'financial_impact' AND column_type = 'double'
)
GROUP BY column_name
