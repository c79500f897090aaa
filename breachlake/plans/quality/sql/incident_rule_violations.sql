-- uses: row_rule_breaks
WITH broken (row_no, rule_id) AS (
    SELECT row_id, rule_id
    FROM row_rule_breaks
    WHERE dataset = 'incidents_master' AND breaks > 0 AND rule_id <> 'attribution_confidence_domain'
    UNION ALL
    SELECT row_no, 'pk_unique' FROM incidents_master QUALIFY row_no > min(row_no) OVER (PARTITION BY incident_id)
)
SELECT row_no, incident_id, list(rule_id ORDER BY rule_id) AS rule_ids
FROM broken JOIN incidents_master USING (row_no)
GROUP BY ALL
