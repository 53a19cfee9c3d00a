-- What anomalies.prior_mean_anomalies returns, in DuckDB SQL over the input tables.
SELECT transaction_id, account_id, execution_timestamp, amount,
    count(*) OVER history AS prior_transactions,
    (sum(amount) OVER history)::DOUBLE / count(*) OVER history AS prior_mean
FROM fact_transactions
WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
WINDOW history AS (
    PARTITION BY account_id ORDER BY epoch_us(execution_timestamp)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY prior_transactions >= 3 AND amount * prior_transactions > 3 * sum(amount) OVER history
