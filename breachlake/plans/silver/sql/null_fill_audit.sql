-- uses: column_profile, incident_rows
WITH fills (column_names, fill_text, fill_number) AS (
    VALUES
        (['attribution_confidence'], 'unknown', NULL),
        (['stock_ticker'], 'nao_listada', NULL),
        (['industry_secondary', 'attack_vector_secondary', 'data_source_secondary'], 'nao_informado', NULL),
        (['attributed_group', 'attack_chain', 'data_type', 'review_flag'], 'nao_informado', NULL),
        (['ransom_source', 'notes'], 'nao_informado', NULL),
        (['downtime_hours'], NULL, (SELECT median(downtime_hours) FROM incident_rows)),
        (['data_compromised_records'], NULL, (SELECT median(data_compromised_records) FROM incident_rows)),
        (['ransom_demanded_usd', 'ransom_paid_usd', 'regulatory_fine_usd', 'insurance_payout_usd'], NULL, 0),
        (['days_to_price_recovery'], NULL, -1)
)
SELECT
    dataset,
    column_name,
    fill_text,
    fill_number,
    nulls AS nulls_before,
    if(fill_text IS NULL AND fill_number IS NULL, nulls, 0) AS nulls_after
FROM column_profile JOIN fills ON list_contains(column_names, column_name)
WHERE NOT (dataset = 'market_impact' AND column_name = 'stock_ticker')
