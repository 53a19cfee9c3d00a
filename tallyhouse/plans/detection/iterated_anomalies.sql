-- What masked.iterated_anomalies returns, in DuckDB SQL over the input tables.
WITH RECURSIVE tested AS (
    SELECT transaction_id, account_id, amount, 0 AS round_no, 0::DOUBLE AS round_mean,
        false AS flagged, true AS goes_on
    FROM fact_transactions
    WHERE account_id IS NOT NULL
    UNION ALL
    SELECT transaction_id, account_id, amount, round_no + 1,
        (sum(amount) OVER rest)::DOUBLE / count(*) OVER rest,
        amount * count(*) OVER rest > 3 * sum(amount) OVER rest,
        max(amount) OVER rest * count(*) OVER rest > 3 * sum(amount) OVER rest
    FROM tested
    WHERE goes_on AND NOT flagged
    WINDOW rest AS (PARTITION BY account_id)
)
SELECT transaction_id, account_id, amount, round_no, round_mean FROM tested WHERE flagged
