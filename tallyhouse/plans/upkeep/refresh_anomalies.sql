-- What refresh.refresh_anomalies returns, in DuckDB SQL over the input tables.
WITH ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
), totals AS (
    SELECT account_id, count(*) AS new_count, sum(amount) AS new_sum,
        count(*) FILTER (NOT is_added) AS old_count, sum(amount) FILTER (NOT is_added) AS old_sum
    FROM ledger
    GROUP BY ALL
)
SELECT transaction_id, account_id, amount,
    old_sum::DOUBLE / old_count AS mean_before, new_sum::DOUBLE / new_count AS mean_after,
    CASE WHEN is_added THEN 'new' WHEN amount * new_count > 3 * new_sum THEN 'raised'
        ELSE 'withdrawn' END AS change
FROM ledger JOIN dim_accounts USING (account_id) JOIN dim_customers USING (customer_id)
JOIN totals USING (account_id)
WHERE (amount * new_count > 3 * new_sum) <> (NOT is_added AND amount * old_count > 3 * old_sum)
