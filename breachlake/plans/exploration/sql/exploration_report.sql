-- uses: incidents_by_year_and_vector, top_countries, label_distribution, vector_medians
-- uses: loss_box_stats, loss_ecdf, ransomware_loss_gap, sector_impact_crosstab, key_variable_correlations
-- uses: discovery_downtime_trend, discovery_histogram_by_size
SELECT 'incidents_by_year_and_vector' AS table_name, 'overview' AS section, count(*) AS num_rows
FROM incidents_by_year_and_vector
UNION ALL SELECT 'top_countries', 'overview', count(*) FROM top_countries
UNION ALL SELECT 'label_distribution', 'overview', count(*) FROM label_distribution
UNION ALL SELECT 'vector_medians', 'overview', count(*) FROM vector_medians
UNION ALL SELECT 'loss_box_stats', 'h1', count(*) FROM loss_box_stats
UNION ALL SELECT 'loss_ecdf', 'h1', count(*) FROM loss_ecdf
UNION ALL SELECT 'ransomware_loss_gap', 'h1', count(*) FROM ransomware_loss_gap
UNION ALL SELECT 'sector_impact_crosstab', 'h2', count(*) FROM sector_impact_crosstab
UNION ALL SELECT 'key_variable_correlations', 'h2', count(*) FROM key_variable_correlations
UNION ALL SELECT 'discovery_downtime_trend', 'h3', count(*) FROM discovery_downtime_trend
UNION ALL SELECT 'discovery_downtime_pearson', 'h3', 1
UNION ALL SELECT 'discovery_histogram_by_size', 'h3', count(*) FROM discovery_histogram_by_size
