-- What timing.velocity_bursts returns, in DuckDB SQL over the input tables.
WITH windows AS (
    SELECT account_id, execution_timestamp AS peak_end,
        count(*) OVER recent AS peak_transactions,
        (sum(amount) OVER recent)::DECIMAL(25, 2) AS peak_amount
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
        AND transaction_type IN ('Withdrawal', 'Transfer')
    WINDOW recent AS (
        PARTITION BY account_id ORDER BY execution_timestamp RANGE INTERVAL 10 MINUTE PRECEDING
    )
)
SELECT *
FROM windows
WHERE peak_transactions > 3
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY peak_transactions DESC, peak_end) = 1
