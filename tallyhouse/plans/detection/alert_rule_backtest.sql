-- What casework.alert_rule_backtest returns, in DuckDB SQL over the input tables.
WITH verdicts AS (
    SELECT account_id, last(is_fraud ORDER BY reviewed_at, review_id) AS is_fraud
    FROM account_reviews
    WHERE is_fraud IS NOT NULL
    GROUP BY account_id
), totals AS (
    SELECT account_id, count(*) AS row_count, sum(amount) AS amount_sum,
        count(DISTINCT amount) AS amounts, max(amount) AS highest
    FROM fact_transactions
    WHERE account_id IS NOT NULL
    GROUP BY ALL
), trials AS (
    SELECT unnest(['salami', 'anomaly']) AS rule, threshold
    FROM (VALUES (2), (3), (5), (10), (20)) AS limits (threshold)
)
SELECT rule, threshold,
    count(account_id) AS flagged_accounts,
    count(*) FILTER (is_fraud) AS true_positives,
    count(*) FILTER (NOT is_fraud) AS false_positives,
    (SELECT count(*) FROM verdicts WHERE is_fraud) - true_positives AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS "precision",
    true_positives / nullif((SELECT count(*) FROM verdicts WHERE is_fraud), 0) AS recall
FROM trials
LEFT JOIN totals ON if(
    rule = 'salami',
    row_count > threshold AND amounts = 1,
    highest * row_count > threshold * amount_sum
)
LEFT JOIN verdicts USING (account_id)
GROUP BY rule, threshold
