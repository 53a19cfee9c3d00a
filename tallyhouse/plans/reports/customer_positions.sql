-- What customers.customer_positions returns, in DuckDB SQL over the input tables.
WITH owned AS (
    SELECT * FROM fact_transactions JOIN dim_accounts USING (account_id)
), holdings AS (
    SELECT customer_id, count(*) AS held, count(*) FILTER (is_active) AS active
    FROM dim_accounts
    GROUP BY ALL
), activity AS (
    SELECT customer_id, count(*) AS row_count, max(execution_timestamp) AS last_executed_at,
        sum(if(transaction_type = 'Deposit', amount, -amount)) AS balance
    FROM owned
    GROUP BY ALL
), main_branches AS (
    SELECT customer_id, branch_id AS main_branch_id
    FROM owned
    WHERE branch_id IS NOT NULL
    GROUP BY customer_id, branch_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, branch_id) = 1
)
SELECT customer_id, full_name,
    coalesce(held, 0) AS accounts,
    coalesce(active, 0) AS active_accounts,
    coalesce(row_count, 0) AS total_transactions,
    coalesce(balance, 0)::DECIMAL(25, 2) AS total_balance,
    last_executed_at, main_branch_id
FROM dim_customers
LEFT JOIN holdings USING (customer_id)
LEFT JOIN activity USING (customer_id)
LEFT JOIN main_branches USING (customer_id)
