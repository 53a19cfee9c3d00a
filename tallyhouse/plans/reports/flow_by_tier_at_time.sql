-- What tiers.flow_by_tier_at_time returns, in DuckDB SQL over the input tables.
WITH attributed AS (
    SELECT customer_id, transaction_type, amount, c.risk_tier AS stored_tier,
        if(s.line_id IS NULL, c.risk_tier, s.risk_tier) AS tier_at_time
    FROM ledger_feed
    JOIN dim_accounts USING (account_id)
    JOIN dim_customers c USING (customer_id)
    LEFT JOIN stg_customers s ON s.email = c.email AND s.received_at <= execution_timestamp
    WHERE execution_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY s.received_at DESC, s.line_id DESC
    ) = 1
)
SELECT stored_tier, tier_at_time,
    count(*) AS total_transactions,
    count(DISTINCT customer_id) AS customers,
    sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_flow
FROM attributed
GROUP BY ALL
