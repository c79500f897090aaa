SELECT *, if(incident_id IS NULL, 'null_id', 'unknown_id') AS reason
FROM (
    SELECT 'financial_impact' AS dataset, row_no, incident_id FROM financial_impact
    UNION ALL SELECT 'market_impact', row_no, incident_id FROM market_impact
)
ANTI JOIN incidents_master USING (incident_id)
