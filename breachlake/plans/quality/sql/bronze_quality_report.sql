-- uses: rule_results
WITH counted AS (
    SELECT
        dataset,
        count(*) AS rules,
        count(*) FILTER (status = 'PASS') AS passed,
        count(*) FILTER (status = 'WARN') AS warned,
        count(*) FILTER (status = 'FAIL') AS failed,
        coalesce(list(full_id ORDER BY status, full_id) FILTER (status <> 'PASS'), []) AS problems
    FROM (SELECT *, dataset || '.' || rule_id AS full_id FROM rule_results)
    GROUP BY ROLLUP (dataset)
)
SELECT
    * REPLACE (coalesce(dataset, 'all') AS dataset),
    CASE WHEN failed > 0 THEN 'rejected' WHEN warned > 0 THEN 'approved_with_remarks' ELSE 'approved' END AS verdict
FROM counted
