-- What reconciliation.monetary_unit_sample returns, in DuckDB SQL over the input tables.
WITH summed AS (
    SELECT *, sum(abs(amount)) OVER (ORDER BY seq, transaction_id) AS through
    FROM fact_transactions
)
SELECT transaction_id, account_id, amount, through::DECIMAL(25, 2) AS cumulative_amount,
    (floor(through)::HUGEINT // 25000 - floor(through - abs(amount))::HUGEINT // 25000)::BIGINT
        AS hits
FROM summed
WHERE hits >= 1
