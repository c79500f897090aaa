-- uses: financial_rows, valid_dates
SELECT
    * EXCLUDE (row_no) REPLACE (
        lower(regexp_replace(direct_loss_method, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS direct_loss_method,
        lower(regexp_replace(total_loss_method, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS total_loss_method,
        coalesce(ransom_demanded_usd, 0) AS ransom_demanded_usd,
        coalesce(ransom_paid_usd, 0) AS ransom_paid_usd,
        coalesce(ransom_source, 'nao_informado') AS ransom_source,
        coalesce(regulatory_fine_usd, 0) AS regulatory_fine_usd,
        coalesce(insurance_payout_usd, 0) AS insurance_payout_usd,
        coalesce(notes, 'nao_informado') AS notes,
        (SELECT instant FROM valid_dates WHERE text = created_at) AS created_at,
        (SELECT instant FROM valid_dates WHERE text = updated_at) AS updated_at
    ),
    coalesce(round_even(10000 * insurance_payout_usd / nullif(total_loss_usd, 0), 0) / 10000, 0) AS proporcao_seguro,
    if(ransom_paid_usd > 0, 1, 0) AS flag_resgate_pago
FROM financial_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY incident_id)
