-- uses: row_rule_breaks, incident_reports
SELECT
    make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
    rule_id,
    count(*) AS messages,
    sum(breaks)::BIGINT AS affected_records,
    if(affected_records = 0, 'PASS', 'FAIL') AS status
FROM row_rule_breaks JOIN incident_reports ON update_id = row_id
WHERE dataset = 'incident_updates' AND rule_id <> 'attribution_confidence_domain'
GROUP BY sent_day, rule_id
