-- The incident reports after the steps that look at one row only.
-- uses: incident_reports, valid_dates
WITH typed AS (
    SELECT
        * EXCLUDE (
            attack_vector_primary, attack_vector_secondary, attribution_confidence, data_type, data_source_type,
            quality_grade
        ) REPLACE (
            (SELECT instant FROM valid_dates WHERE text = incident_date) AS incident_date,
            (SELECT instant FROM valid_dates WHERE text = discovery_date) AS discovery_date,
            (SELECT instant FROM valid_dates WHERE text = disclosure_date) AS disclosure_date,
            (SELECT instant FROM valid_dates WHERE text = created_at) AS created_at,
            (SELECT instant FROM valid_dates WHERE text = updated_at) AS updated_at
        ),
        lower(regexp_replace(
            COLUMNS('^(?:attack_vector_.*|attribution_confidence|data_type|data_source_type|quality_grade)$'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )) AS "\0"
    FROM incident_reports
)
SELECT
    * REPLACE (
        coalesce(industry_secondary, 'nao_informado') AS industry_secondary,
        coalesce(stock_ticker, 'nao_listada') AS stock_ticker,
        coalesce(attack_vector_secondary, 'nao_informado') AS attack_vector_secondary,
        coalesce(attack_chain, 'nao_informado') AS attack_chain,
        coalesce(attributed_group, 'nao_informado') AS attributed_group,
        coalesce(attribution_confidence, 'unknown') AS attribution_confidence,
        coalesce(data_type, 'nao_informado') AS data_type,
        coalesce(data_source_secondary, 'nao_informado') AS data_source_secondary,
        coalesce(review_flag, 'nao_informado') AS review_flag,
        coalesce(notes, 'nao_informado') AS notes
    ),
    year(incident_date)::INT AS ano_incidente,
    month(incident_date)::INT AS mes_incidente,
    quarter(incident_date)::INT AS trimestre_incidente,
    floor((epoch(discovery_date) - epoch(incident_date)) / 86400)::INT AS dias_ate_descoberta,
    floor((epoch(disclosure_date) - epoch(discovery_date)) / 86400)::INT AS dias_ate_divulgacao,
    if(attack_vector_primary = 'ransomware', 1, 0) AS flag_ransomware,
    CASE
        WHEN employee_count < 100 THEN 'micro'
        WHEN employee_count < 500 THEN 'pequena'
        WHEN employee_count < 5000 THEN 'media'
        WHEN employee_count >= 5000 THEN 'grande'
        ELSE 'nao_informado'
    END AS porte_empresa,
    if(attribution_confidence IN ('confirmed', 'probable'), 1, 0) AS flag_atribuicao_conhecida
FROM typed
