-- What salami.account_velocity returns, in DuckDB SQL over the input tables.
WITH shifted AS (
    SELECT *, amount - min(amount) OVER (PARTITION BY account_id) AS above_lowest
    FROM fact_transactions
)
SELECT account_id,
    count(account_id) AS total_transactions,
    sum(amount)::DOUBLE / count(*) AS avg_transaction_size,
    stddev_samp(above_lowest) AS amount_variance
FROM shifted
GROUP BY ALL
