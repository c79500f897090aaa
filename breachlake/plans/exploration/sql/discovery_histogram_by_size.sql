-- uses: silver_incidents
WITH bands AS (
    SELECT
        porte_empresa,
        list(dias_ate_descoberta) AS delays,
        if(min(dias_ate_descoberta) = max(dias_ate_descoberta), 0.5, 0)::DOUBLE AS margin,
        min(dias_ate_descoberta) - margin AS low,
        max(dias_ate_descoberta) + margin AS high
    FROM silver_incidents
    WHERE employee_count IS NOT NULL AND dias_ate_descoberta IS NOT NULL
    GROUP BY porte_empresa
)
SELECT
    porte_empresa,
    bin::INT AS bin,
    low + bin * (high - low) / 20 AS bin_low,
    low + (bin + 1) * (high - low) / 20 AS bin_high,
    len([x FOR x IN delays IF least(floor(20 * (x - low) / (high - low)), 19) = bin]) AS incidentes
FROM (SELECT *, unnest(range(20)) AS bin FROM bands)
