-- uses: aged_balances
SELECT *, overdue / nullif(balance, 0) AS overdue_share,
    (balance - lag(balance) OVER (ORDER BY snapshot_date))::DECIMAL(19, 2) AS balance_change
FROM (
    SELECT snapshot_date, count(*) AS customers,
        sum(balance)::DECIMAL(19, 2) AS balance,
        sum(not_due)::DECIMAL(19, 2) AS not_due,
        sum(grace)::DECIMAL(19, 2) AS grace,
        sum(overdue)::DECIMAL(19, 2) AS overdue,
        sum(overdue_17_31)::DECIMAL(19, 2) AS overdue_17_31,
        sum(overdue_32_180)::DECIMAL(19, 2) AS overdue_32_180,
        sum(overdue_181_plus)::DECIMAL(19, 2) AS overdue_181_plus
    FROM aged_balances
    GROUP BY ALL
)
