-- uses: payments_fact
WITH bank AS (
    SELECT date_trunc('month', posting_date)::DATE AS month_start, account, count(*) AS n,
        sum(if(side = 'S', amount, -amount)) AS net
    FROM clean_bank_lines
    WHERE doc_type = 'DZ' AND posting_date IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT date_trunc('month', posting_date)::DATE AS month_start,
        coalesce(cash_account, 'SIN CUENTA') AS account, count(*) AS n, sum(amount) AS net
    FROM payments_fact
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, account,
    coalesce(bank.n, 0) AS bank_rows, coalesce(bank.net, 0)::DECIMAL(19, 2) AS bank_net,
    coalesce(counted.n, 0) AS payments, coalesce(counted.net, 0)::DECIMAL(19, 2) AS cash,
    (bank_net - cash)::DECIMAL(19, 2) AS difference
FROM bank FULL JOIN counted USING (month_start, account)
