-- uses: delay_and_downtime
WITH line AS (
    SELECT
        min(dias_ate_descoberta) AS low,
        max(dias_ate_descoberta) AS high,
        regr_slope(downtime_hours, dias_ate_descoberta) AS slope,
        regr_intercept(downtime_hours, dias_ate_descoberta) AS intercept
    FROM delay_and_downtime
)
SELECT
    point::INT AS point,
    low + point * (high - low) / 199 AS days,
    intercept + slope * days AS fitted_downtime,
    slope,
    intercept
FROM (SELECT *, unnest(range(200)) AS point FROM line WHERE low < high)
