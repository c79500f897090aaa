-- uses: rule_results
SELECT * FROM rule_results WHERE dataset = 'financial_impact'
