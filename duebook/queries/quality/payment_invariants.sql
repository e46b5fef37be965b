-- uses: unapplied_payments
SELECT count(*) AS payments,
    coalesce(sum(amount), 0)::DECIMAL(19, 2) AS cash,
    coalesce(sum(amount) FILTER (is_linked), 0)::DECIMAL(19, 2) AS linked_cash,
    coalesce(sum(amount) FILTER (is_unapplied), 0)::DECIMAL(19, 2) AS unapplied_cash,
    linked_cash + unapplied_cash = cash AS is_conserved,
    count(*) FILTER (is_linked AND is_unapplied) AS in_both,
    count(*) FILTER (NOT is_linked AND NOT is_unapplied) AS in_neither,
    (SELECT count(*) FROM unapplied_payments WHERE reason = 'REVISAR') AS to_review,
    count(DISTINCT doc_id) FILTER (
        is_cleared AND posting_key IN ('11', '15') AND is_mixed AND NOT is_direct
    ) AS guard_excluded_docs
FROM (
    SELECT *,
        line_id IN (SELECT payment_id FROM payment_bridge) AS is_linked,
        line_id IN (SELECT payment_id FROM payment_bridge WHERE link_rule = 'GRUPO') AS is_direct,
        line_id IN (SELECT line_id FROM unapplied_payments) AS is_unapplied,
        clearing_doc IN (SELECT child_doc FROM clearing_hops WHERE feeders > 1) AS is_mixed
    FROM payments_fact
)
