-- uses: market_rows, valid_dates
SELECT
    * EXCLUDE (row_no) REPLACE (
        coalesce(days_to_price_recovery, -1) AS days_to_price_recovery,
        coalesce(notes, 'nao_informado') AS notes,
        (SELECT instant FROM valid_dates WHERE text = created_at) AS created_at,
        (SELECT instant FROM valid_dates WHERE text = updated_at) AS updated_at
    ),
    if(abnormal_return_1d < -0.05, 1, 0) AS flag_queda_acentuada,
    round_even(10000 * (post_incident_volatility_30d - pre_incident_volatility_30d), 0) / 10000 AS aumento_volatilidade
FROM market_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
