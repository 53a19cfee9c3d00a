-- What timing.dormant_reactivations returns, in DuckDB SQL over the input tables.
WITH wakes AS (
    SELECT account_id, execution_timestamp AS woke_at,
        lag(execution_timestamp) OVER by_execution AS last_active_at,
        ((epoch_us(woke_at) - epoch_us(last_active_at)) // 86400000000)::INT AS idle_days
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
    QUALIFY idle_days >= 180
)
SELECT wakes.*, count(*) AS transactions_24h,
    sum(if(transaction_type IN ('Withdrawal', 'Transfer'), amount, 0))::DECIMAL(25, 2)
        AS outflows_24h
FROM wakes JOIN fact_transactions USING (account_id)
WHERE execution_timestamp >= woke_at AND execution_timestamp < woke_at + INTERVAL 24 HOUR
GROUP BY ALL
