-- uses: silver_incidents
WITH counted AS (
    SELECT
        coalesce(sector_name, industry_primary) AS setor,
        count(*) FILTER (flag_alto_impacto = 0) AS baixo_impacto,
        count(*) FILTER (flag_alto_impacto = 1) AS alto_impacto,
        count(*) AS total
    FROM silver_incidents LEFT JOIN sector_names ON industry_code = industry_primary
    WHERE industry_primary IS NOT NULL
    GROUP BY setor
)
SELECT
    *,
    (row_number() OVER (ORDER BY total DESC, setor))::INT AS place,
    round_even(100 * baixo_impacto / total, 0) / 100 AS baixo_share,
    round_even(100 * alto_impacto / total, 0) / 100 AS alto_share
FROM counted
QUALIFY place <= 10
