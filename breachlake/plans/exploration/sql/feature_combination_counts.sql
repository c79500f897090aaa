-- uses: silver_incidents
SELECT
    (row_number() OVER commonest_first)::INT AS place,
    flag_ransomware,
    porte_empresa,
    flag_atribuicao_conhecida,
    count(*) AS incidentes
FROM silver_incidents
GROUP BY flag_ransomware, porte_empresa, flag_atribuicao_conhecida
WINDOW commonest_first AS (ORDER BY count(*) DESC, flag_ransomware, porte_empresa, flag_atribuicao_conhecida)
QUALIFY place <= 10
