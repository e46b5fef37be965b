-- uses: typed_bank_lines
WITH cases AS (
    SELECT *,
        CASE
            WHEN src = 'BSIS' AND open_item_flag = 'X'
                AND extract_date = (SELECT max(extract_date) FROM bank_lines) THEN 1
            WHEN src = 'BSIS' AND open_item_flag IS DISTINCT FROM 'X' THEN 2
            WHEN src = 'BSAS' THEN 3
        END AS kind
    FROM typed_bank_lines
    WHERE left(account, 7) IN ('0000111', '0000113')
), strongest AS (
    SELECT * FROM cases
    QUALIFY kind = min(kind) OVER (PARTITION BY company, account, fiscal_year, doc_id, line_no)
), sightings AS (
    SELECT *,
        extract_date = min(extract_date) OVER line AS is_first,
        extract_date = max(extract_date) OVER line AS is_last
    FROM strongest
    WINDOW line AS (PARTITION BY company, account, fiscal_year, doc_id, line_no)
)
SELECT f.* EXCLUDE (extract_date, src, kind, is_first, is_last) REPLACE (
    l.assignment AS assignment,
    l.line_text AS line_text,
    if(f.kind = 2, l.reference, f.reference) AS reference,
    if(f.kind = 3, l.clearing_date, f.clearing_date) AS clearing_date,
    if(f.kind = 3, l.clearing_doc, f.clearing_doc) AS clearing_doc,
    if(f.kind = 3, l.clearing_year, f.clearing_year) AS clearing_year,
    if(f.kind = 3, l.reset_flag, f.reset_flag) AS reset_flag
)
FROM sightings f
JOIN sightings l USING (company, account, fiscal_year, doc_id, line_no)
WHERE f.is_first AND l.is_last
