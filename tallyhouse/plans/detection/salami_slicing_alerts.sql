-- What salami.salami_slicing_alerts returns, in DuckDB SQL over the input tables.
SELECT account_id, count(*) AS total_transactions, 0::DOUBLE AS amount_variance
FROM fact_transactions
GROUP BY account_id
HAVING count(account_id) > 3 AND count(DISTINCT amount) = 1
ORDER BY total_transactions DESC, account_id
