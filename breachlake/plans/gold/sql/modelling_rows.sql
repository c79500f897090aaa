-- What features are made from: the split incidents, and the feed's messages, which have no split.
-- uses: silver_incidents, stratified_split, clean_reports, silver_market
WITH reports AS (
    SELECT incident.*, split
    FROM silver_incidents AS incident
    JOIN stratified_split AS assigned ON assigned.incident_id IS NOT DISTINCT FROM incident.incident_id
    UNION ALL BY NAME
    SELECT * FROM clean_reports WHERE update_id IS NOT NULL
)
SELECT
    reports.* REPLACE (
        coalesce(industry_primary, 'nao_informado') AS industry_primary,
        coalesce(attack_vector_primary, 'nao_informado') AS attack_vector_primary,
        coalesce(data_source_type, 'nao_informado') AS data_source_type
    ),
    price_7d_before,
    volume_avg_30d_baseline,
    pre_incident_volatility_30d,
    earnings_announcement_within_7d
FROM reports LEFT JOIN silver_market AS market ON market.incident_id IS NOT DISTINCT FROM reports.incident_id
