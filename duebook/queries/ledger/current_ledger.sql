-- uses: latest_open_items, clean_cleared_items
SELECT line_id, company, fiscal_year, doc_id, line_no, customer_id, is_cleared, doc_type,
    posting_key, side, amount, doc_date, posting_date, due_date, line_text, ref_doc, ref_year,
    dunning_level, clearing_date, clearing_doc, clearing_year
FROM (
    SELECT * EXCLUDE (clearing_date, clearing_doc, clearing_year), false AS is_cleared
    FROM latest_open_items
    UNION ALL BY NAME
    SELECT *, true AS is_cleared
    FROM clean_cleared_items
    WHERE clearing_date >= DATE '2022-01-01'
        AND line_id NOT IN (SELECT line_id FROM latest_open_items)
)
