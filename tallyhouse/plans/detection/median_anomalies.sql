-- What anomalies.median_anomalies returns, in DuckDB SQL over the input tables.
WITH medians AS (
    SELECT account_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM fact_transactions
    GROUP BY ALL
), deviations AS (
    SELECT account_id, median_amount,
        list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(25, 2)
            AS median_deviation
    FROM fact_transactions JOIN medians USING (account_id)
    GROUP BY account_id, median_amount
)
SELECT transaction_id, account_id, amount, median_amount, median_deviation
FROM fact_transactions JOIN deviations USING (account_id)
WHERE amount - median_amount > 10 * median_deviation
