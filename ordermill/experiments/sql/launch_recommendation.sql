-- Per enrolled variant: arm size, z-test, revenue, spend and failures, and what follows from them.
WITH failures AS (
    SELECT variant, failure_rate_diff, least(cancel_rate + refund_rate, 1) AS rate,
           rate * (1 - rate) / order_count AS noise
    FROM ${experiment_guardrails}
    WHERE experiment_name = 'exp_main'
), figures AS (
    SELECT variant AS exp_variant, is_mismatch, t.* EXCLUDE exp_variant,
           lift_pct AS revenue_lift_pct,
           variant_mean - control_mean AS spend_diff, std_error AS spend_std_error,
           failure_rate_diff,
           sqrt(noise + (SELECT noise FROM failures WHERE variant = 'control')) AS failure_std_error
    FROM ${sample_ratio_check}
    LEFT JOIN ${intent_to_treat_test} USING (experiment_name, variant)
    LEFT JOIN failures USING (variant)
    LEFT JOIN ${multi_item_ztest} t ON t.exp_variant = variant
    LEFT JOIN ${experiment_lift} l ON l.exp_variant = variant AND metric = 'avg_revenue_per_user'
    WHERE experiment_name = 'exp_main'
)
SELECT *,
       CASE WHEN is_mismatch THEN 'investigate'
            WHEN failure_rate_diff > 1.959964 * failure_std_error
                OR spend_diff < -1.959964 * spend_std_error
                OR (p_value < 0.05 AND z < 0) THEN 'stop'
            WHEN p_value < 0.05 AND z > 0 AND revenue_lift_pct >= 0 AND spend_diff >= 0 THEN 'ship'
            ELSE 'keep_testing' END AS recommendation
FROM figures
