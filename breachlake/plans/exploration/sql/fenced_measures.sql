-- Each incident's downtime and direct loss, with the quartiles and fences of its attack vector.
-- uses: silver_master
SELECT
    *,
    quantile_cont(x, 0.25) OVER same_box AS q1,
    quantile_cont(x, 0.5) OVER same_box AS median,
    quantile_cont(x, 0.75) OVER same_box AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    UNPIVOT (SELECT incident_id, attack_vector_primary, downtime_hours, direct_loss_usd FROM silver_master)
    ON downtime_hours, direct_loss_usd INTO NAME measure VALUE x
)
WHERE attack_vector_primary IS NOT NULL
WINDOW same_box AS (PARTITION BY measure, attack_vector_primary)
