-- What alerts.stream_salami_alerts returns, in DuckDB SQL over the input tables.
WITH placed AS (
    SELECT *, row_number() OVER by_arrival AS place, first(amount) OVER by_arrival AS first_amount
    FROM fact_transactions
    WHERE account_id IS NOT NULL
    WINDOW by_arrival AS (PARTITION BY account_id ORDER BY seq, transaction_id)
)
SELECT account_id, first_amount AS amount,
    min(seq) FILTER (place = 4) AS raised_seq,
    min(seq) FILTER (placed.amount <> first_amount) AS withdrawn_seq,
    count(*) AS total_transactions
FROM placed
GROUP BY account_id, first_amount
HAVING count(*) FILTER (place <= 4 AND placed.amount = first_amount) = 4
