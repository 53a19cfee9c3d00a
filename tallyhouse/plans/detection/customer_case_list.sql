-- What casework.customer_case_list returns, in DuckDB SQL over the input tables.
WITH totals AS (
    SELECT account_id, count(*) AS row_count, sum(amount) AS amount_sum
    FROM fact_transactions
    GROUP BY ALL
), findings AS (
    SELECT customer_id, full_name, risk_tier,
        count(DISTINCT account_id) FILTER (row_count > 3 AND amounts = 1) AS salami_accounts,
        count(*) FILTER (amount * row_count > 3 * amount_sum) AS anomalies,
        sum(if(amount * row_count > 3 * amount_sum, amount, 0))::DECIMAL(25, 2) AS anomaly_amount,
        sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS total_balance
    FROM fact_transactions
    JOIN totals USING (account_id)
    JOIN (
        SELECT account_id, count(DISTINCT amount) AS amounts FROM fact_transactions GROUP BY ALL
    ) USING (account_id)
    JOIN dim_accounts USING (account_id) JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (ORDER BY salami_accounts DESC, anomaly_amount DESC, customer_id) AS priority
FROM findings
WHERE salami_accounts > 0 OR anomalies > 0
