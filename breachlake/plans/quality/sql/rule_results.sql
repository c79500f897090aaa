-- uses: row_rule_breaks, dedup_counts, column_profile
WITH counted (dataset, rule_id, affected_records) AS (
    SELECT dataset, rule_id, sum(breaks)::BIGINT FROM row_rule_breaks WHERE dataset <> 'incident_updates' GROUP BY ALL
    UNION ALL SELECT dataset, 'pk_unique', rows_before - rows_after FROM dedup_counts
    UNION ALL SELECT dataset, 'full_row_duplicates', removed_copies FROM dedup_counts
    UNION ALL
    SELECT dataset, 'high_missing_columns', count(*) FILTER (nulls > num_rows / 2) FROM column_profile GROUP BY dataset
)
SELECT
    dataset,
    rule_id,
    if(
        rule_id IN ('full_row_duplicates', 'high_missing_columns', 'attribution_confidence_domain'),
        'warning',
        'critical'
    ) AS severity,
    CASE WHEN affected_records = 0 THEN 'PASS' WHEN severity = 'warning' THEN 'WARN' ELSE 'FAIL' END AS status,
    affected_records
FROM counted
