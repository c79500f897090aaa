-- How many times each raw row, or each distinct feed message, breaks each row-level rule.
-- uses: incident_reports, financial_rows, market_rows, source_cells, valid_dates
WITH incidents AS (
    SELECT
        if(update_id IS NULL, 'incidents_master', 'incident_updates') AS dataset,
        coalesce(row_no, update_id) AS row_id,
        [incident_id IS NULL] AS pk_not_null,
        [country_hq IS NULL OR NOT regexp_full_match(country_hq, '[A-Z][A-Z]')] AS country_hq_iso2,
        [attack_vector_primary IS NULL OR attack_vector_primary NOT IN (
            'phishing', 'ddos', 'malware', 'trojan', 'data_breach', 'supply_chain', 'backdoor', 'apt', 'ransomware'
        )] AS attack_vector_domain,
        [attribution_confidence NOT IN ('unknown', 'suspected', 'probable', 'confirmed')]
            AS attribution_confidence_domain,
        [discovered.instant < began.instant] AS discovery_after_incident,
        [disclosed.instant < discovered.instant] AS disclosure_after_discovery,
        [quality_score NOT BETWEEN 0 AND 100] AS quality_score_range,
        [company_revenue_usd < 0, employee_count < 0, data_compromised_records < 0, downtime_hours < 0]
            AS non_negative_numeric
    FROM incident_reports
    LEFT JOIN valid_dates AS began ON began.text = incident_date
    LEFT JOIN valid_dates AS discovered ON discovered.text = discovery_date
    LEFT JOIN valid_dates AS disclosed ON disclosed.text = disclosure_date
),
financial AS (
    SELECT
        'financial_impact' AS dataset,
        row_no AS row_id,
        [incident_id IS NULL] AS pk_not_null,
        [(incident_id IN (SELECT incident_id FROM incidents_master)) IS NOT TRUE] AS fk_incident_exists,
        [amount < 0 FOR amount IN [*COLUMNS('_(usd|bound)$')]] AS non_negative_numeric,
        [insurance_payout_usd > total_loss_usd] AS insurance_lte_total,
        [(total_loss_usd < total_loss_lower_bound)::INT + (total_loss_usd > total_loss_upper_bound)::INT > 0]
            AS total_inside_bounds
    FROM financial_rows
),
market AS (
    SELECT
        'market_impact' AS dataset,
        row_no AS row_id,
        [incident_id IS NULL] AS pk_not_null,
        [(incident_id IN (SELECT incident_id FROM incidents_master)) IS NOT TRUE] AS fk_incident_exists,
        [amount < 0 FOR amount IN [*COLUMNS('^price_|^market_cap|_volatility_30d$')]] AS non_negative_prices,
        [p_value_1d NOT BETWEEN 0 AND 1, p_value_30d NOT BETWEEN 0 AND 1] AS p_values_between_0_1,
        [volume_ratio_disclosure < 0] AS volume_ratio_non_negative
    FROM market_rows
),
judged (dataset, row_id, rule_id, conditions) AS (
    FROM (UNPIVOT incidents ON COLUMNS(* EXCLUDE (dataset, row_id)))
    UNION ALL FROM (UNPIVOT financial ON COLUMNS(* EXCLUDE (dataset, row_id)))
    UNION ALL FROM (UNPIVOT market ON COLUMNS(* EXCLUDE (dataset, row_id)))
    UNION ALL
    SELECT dataset, row_no, 'date_parse_' || column_name, [text IS NOT NULL AND instant IS NULL]
    FROM source_cells LEFT JOIN valid_dates USING (text)
    WHERE regexp_matches(column_name, '_(date|at)$')
)
SELECT dataset, row_id, rule_id, len([holds FOR holds IN conditions IF holds]) AS breaks
FROM judged
