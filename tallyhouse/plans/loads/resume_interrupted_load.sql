-- What history.resume_interrupted_load returns, in DuckDB SQL over the input tables.
WITH posted AS (
    SELECT
        ceil(4 * row_number() OVER (ORDER BY seq, transaction_id) / count(*) OVER ())::INT
            AS commit_no,
        sum(if(transaction_type = 'Deposit', amount, -amount)) OVER by_arrival AS balance
    FROM fact_transactions
    WINDOW by_arrival AS (PARTITION BY account_id ORDER BY seq, transaction_id)
)
SELECT commit_no, if(commit_no <= 2, 1, 2) AS run_no,
    if(commit_no <= 2, count(*), 0) AS rows_visible_after_stop,
    count(*) AS rows_stored, sum(balance) AS balance_total
FROM posted
GROUP BY commit_no
