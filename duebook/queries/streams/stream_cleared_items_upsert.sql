-- uses: clean_cleared_items
SELECT line_id, customer_id, doc_type, doc_date, due_date, clearing_date, clearing_doc,
    clearing_year, line_text, amount, first_extract, last_extract
FROM clean_cleared_items
