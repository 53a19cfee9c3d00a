-- What customers.risk_tier_exposure returns, in DuckDB SQL over the input tables.
WITH balances AS (
    SELECT account_id, sum(if(transaction_type = 'Deposit', amount, -amount)) AS balance
    FROM fact_transactions
    GROUP BY ALL
)
SELECT risk_tier, account_type,
    count(*) AS accounts,
    count(DISTINCT c.customer_id) AS customers,
    count(*) FILTER (balance < 0) AS overdrawn_accounts,
    coalesce(sum(balance), 0)::DECIMAL(25, 2) AS total_balance,
    sum(if(balance < 0, -balance, 0))::DECIMAL(25, 2) AS overdrawn_amount
FROM dim_accounts a
LEFT JOIN balances USING (account_id)
LEFT JOIN dim_customers c ON c.customer_id = a.customer_id
WHERE is_active IS DISTINCT FROM false
GROUP BY ALL
