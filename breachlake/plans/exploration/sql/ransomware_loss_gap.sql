-- uses: silver_master
SELECT
    count(direct_loss_usd) FILTER (flag_ransomware = 1) AS n_ransomware,
    count(direct_loss_usd) FILTER (flag_ransomware = 0) AS n_other,
    median(direct_loss_usd) FILTER (flag_ransomware = 1) AS median_ransomware,
    median(direct_loss_usd) FILTER (flag_ransomware = 0) AS median_other,
    100 * (median_ransomware - median_other) / nullif(median_other, 0) AS gap_pct
FROM silver_master
