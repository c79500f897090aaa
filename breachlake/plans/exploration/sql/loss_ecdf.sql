-- uses: silver_master
SELECT
    flag_ransomware,
    row_number() OVER (PARTITION BY flag_ransomware ORDER BY direct_loss_usd) AS sorted_position,
    direct_loss_usd,
    (sorted_position - 1) / greatest(count(*) OVER (PARTITION BY flag_ransomware) - 1, 1) AS cumulative_share
FROM silver_master
WHERE direct_loss_usd IS NOT NULL
