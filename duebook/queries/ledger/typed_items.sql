-- Every usable customer ledger row of every extract, open and cleared.
SELECT DISTINCT
    is_cleared,
    extract_date,
    concat_ws('|', bukrs, gjahr::INT, belnr, buzei::INT) AS line_id,
    bukrs AS company,
    gjahr::INT AS fiscal_year,
    belnr AS doc_id,
    buzei::INT AS line_no,
    kunnr::BIGINT::VARCHAR AS customer_id,
    nullif(trim(blart, ' '), '') AS doc_type,
    nullif(trim(bschl, ' '), '') AS posting_key,
    nullif(trim(shkzg, ' '), '') AS side,
    coalesce(dmbtr, 0)::DECIMAL(15, 2) AS amount,
    coalesce(wrbtr, 0)::DECIMAL(15, 2) AS doc_amount,
    nullif(trim(waers, ' '), '') AS currency,
    try_strptime(regexp_extract(bldat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS doc_date,
    try_strptime(regexp_extract(budat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS posting_date,
    try_strptime(regexp_extract(cpudt, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS entry_date,
    try_strptime(regexp_extract(zfbdt, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE
        + coalesce(zbd1t, 0)::INT AS due_date,
    coalesce(zbd1t, 0)::INT AS term_days,
    nullif(trim(zterm, ' '), '') AS terms,
    nullif(trim(zuonr, ' '), '') AS assignment,
    nullif(trim(xblnr, ' '), '') AS reference,
    nullif(trim(sgtxt, ' '), '') AS line_text,
    nullif(trim(rebzg, ' '), '') AS ref_doc,
    TRY_CAST(regexp_extract(rebzj, '^ *(\d+) *$', 1) AS INT) AS ref_year,
    TRY_CAST(regexp_extract(rebzz, '^ *(\d+) *$', 1) AS INT) AS ref_line,
    nullif(trim(manst, ' '), '') AS dunning_level,
    try_strptime(regexp_extract(madat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS last_dunned,
    try_strptime(regexp_extract(augdt, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS clearing_date,
    nullif(trim(augbl, ' '), '') AS clearing_doc,
    nullif(TRY_CAST(regexp_extract(auggj, '^ *(\d+) *$', 1) AS INT), 0) AS clearing_year
FROM (
    SELECT *, true AS is_cleared FROM cleared_items
    UNION ALL BY NAME
    SELECT *, false AS is_cleared FROM open_items
)
WHERE mandt = '400' AND regexp_full_match(kunnr, '\d{10}')
    AND regexp_full_match(gjahr, '\d{4}') AND regexp_full_match(buzei, '\d{3}')
