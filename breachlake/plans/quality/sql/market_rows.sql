-- The raw market rows with NaN as null.
SELECT
    row_no, incident_id, stock_ticker, sector_index, earnings_announcement_within_7d, notes, created_at, updated_at,
    list_filter(
        [COLUMNS('.*(?:price|volume|return|car_|t_statistic|p_value|market_cap|volatility).*')], lambda x: NOT isnan(x)
    )[1] AS "\0"
FROM market_impact
