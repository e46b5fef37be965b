-- uses: clean_open_items
SELECT * FROM clean_open_items WHERE extract_date = (SELECT max(extract_date) FROM open_items)
