-- What deployment.live_view returns, in DuckDB SQL over the input tables.
WITH ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
), first_reading AS (
    SELECT account_id, count(*) AS transactions_before
    FROM fact_transactions
    GROUP BY account_id
    HAVING count(account_id) > 3 AND count(DISTINCT amount) = 1
), second_reading AS (
    SELECT account_id, count(*) AS transactions_after
    FROM ledger
    GROUP BY account_id
    HAVING count(account_id) > 3 AND count(DISTINCT amount) = 1
)
SELECT *, CASE WHEN transactions_before IS NULL THEN 'raised'
    WHEN transactions_after IS NULL THEN 'withdrawn' ELSE 'kept' END AS change
FROM first_reading FULL JOIN second_reading USING (account_id)
