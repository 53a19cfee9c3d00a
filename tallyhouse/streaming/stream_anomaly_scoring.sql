-- What alerts.stream_anomaly_scoring returns, in DuckDB SQL over the input tables.
WITH totals AS (
    SELECT account_id, count(*) AS row_count, sum(amount) AS amount_sum
    FROM fact_transactions
    GROUP BY ALL
)
SELECT DISTINCT transaction_id, account_id, full_name, amount,
    amount_sum::DOUBLE / row_count AS avg_transaction_size, execution_timestamp
FROM ledger_feed JOIN dim_accounts USING (account_id) JOIN dim_customers USING (customer_id)
JOIN totals USING (account_id)
ANTI JOIN fact_transactions USING (transaction_id)
WHERE amount * row_count > 3 * amount_sum
