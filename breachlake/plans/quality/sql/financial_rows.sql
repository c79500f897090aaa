-- The raw financial rows with NaN as null.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '_(usd|bound)$')),
    list_filter([COLUMNS('.*_(?:usd|bound)$')], lambda x: NOT isnan(x))[1] AS "\0"
FROM financial_impact
