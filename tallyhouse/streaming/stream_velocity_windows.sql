-- What alerts.stream_velocity_windows returns, in DuckDB SQL over the input tables.
WITH entries AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, execution_timestamp) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start
    FROM (SELECT DISTINCT * FROM ledger_feed)
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
)
SELECT account_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS total_transactions,
    sum(if(transaction_type IN ('Withdrawal', 'Transfer'), amount, 0))::DECIMAL(25, 2)
        AS total_outflows
FROM entries
GROUP BY ALL
HAVING count(*) > 3
