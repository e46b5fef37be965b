-- Every usable general-ledger row of every extract.
SELECT DISTINCT
    extract_date,
    src,
    bukrs AS company,
    hkont AS account,
    gjahr::INT AS fiscal_year,
    belnr AS doc_id,
    buzei::INT AS line_no,
    src = 'BSAS' AS is_cleared,
    nullif(trim(blart, ' '), '') AS doc_type,
    try_strptime(regexp_extract(budat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS posting_date,
    try_strptime(regexp_extract(bldat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS doc_date,
    try_strptime(regexp_extract(valut, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS value_date,
    nullif(trim(shkzg, ' '), '') AS side,
    coalesce(dmbtr, 0)::DECIMAL(15, 2) AS amount,
    nullif(trim(zuonr, ' '), '') AS assignment,
    nullif(trim(xblnr, ' '), '') AS reference,
    nullif(trim(sgtxt, ' '), '') AS line_text,
    try_strptime(regexp_extract(augdt, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS clearing_date,
    nullif(trim(augbl, ' '), '') AS clearing_doc,
    nullif(TRY_CAST(regexp_extract(auggj, '^ *(\d+) *$', 1) AS INT), 0) AS clearing_year,
    nullif(trim(xopvw, ' '), '') AS open_item_flag,
    nullif(trim(xragl, ' '), '') AS reset_flag
FROM bank_lines
WHERE mandt = '400' AND regexp_full_match(gjahr, '\d{4}') AND regexp_full_match(buzei, '\d{3}')
