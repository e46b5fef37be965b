-- uses: invoice_paid_dates, unapplied_payments
WITH entries (day, item_no, amount) AS (
    SELECT paid_date, slice_no, amount FROM invoice_paid_dates
    UNION ALL SELECT paid_date, 5, amount FROM invoice_paid_dates
    UNION ALL SELECT doc_date, 6, amount FROM unapplied_payments
    UNION ALL SELECT doc_date, 7, amount FROM payments_fact
    UNION ALL SELECT paid_date, 7, -amount FROM invoice_paid_dates
    UNION ALL SELECT doc_date, 7, -amount FROM unapplied_payments
    UNION ALL SELECT doc_date, 8, amount FROM payments_fact
    UNION ALL SELECT clearing_date, 9, amount FROM payments_fact
    UNION ALL SELECT posting_date, 10, amount FROM payments_fact
), items AS (
    SELECT date_trunc('month', day)::DATE AS month_start, item_no::INT AS item_no,
        sum(amount)::DECIMAL(19, 2) AS amount
    FROM (
        SELECT * FROM entries
        UNION ALL
        SELECT day, unnest(range(1, 11)), 0 FROM (SELECT DISTINCT day FROM entries)
    )
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT i.*,
    CASE
        WHEN i.item_no <= 4 THEN 100 * i.amount / nullif(paid.amount, 0)
        WHEN i.item_no = 5 THEN 100
    END AS share_pct
FROM items i JOIN items paid ON paid.month_start = i.month_start AND paid.item_no = 5
