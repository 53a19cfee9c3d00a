-- What staged.coerce_money returns, in DuckDB SQL over the input tables.
WITH lines AS (
    SELECT DISTINCT line_id, amount AS sent, round(amount, 2) AS in_cents FROM stg_transactions
)
SELECT line_id, if(abs(in_cents) < 10000000000000, in_cents, NULL)::DECIMAL(15, 2) AS amount,
    CASE WHEN sent IS NULL THEN 'missing' WHEN abs(in_cents) >= 10000000000000 THEN 'overflow'
        WHEN in_cents <> sent THEN 'rounded' ELSE 'exact' END AS status
FROM lines
