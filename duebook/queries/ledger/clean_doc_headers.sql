WITH sightings AS (
    SELECT DISTINCT *,
        min(extract_date) OVER document AS first_extract,
        max(extract_date) OVER document AS last_extract
    FROM doc_headers
    WHERE mandt = '400' AND regexp_full_match(gjahr, '\d{4}') AND trim(blart, ' ') = 'DZ'
    WINDOW document AS (PARTITION BY bukrs, gjahr, belnr)
)
SELECT
    bukrs AS company,
    gjahr::INT AS fiscal_year,
    belnr AS doc_id,
    'DZ' AS doc_type,
    try_strptime(regexp_extract(f.bldat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS doc_date,
    try_strptime(regexp_extract(f.budat, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS posting_date,
    try_strptime(regexp_extract(f.cpudt, '^ *(\d{8}) *$', 1), '%Y%m%d')::DATE AS entry_date,
    nullif(trim(f.usnam, ' '), '') AS user_name,
    nullif(trim(f.tcode, ' '), '') AS transaction_code,
    nullif(trim(l.bktxt, ' '), '') AS header_text,
    nullif(trim(l.stblg, ' '), '') AS reversal_doc,
    TRY_CAST(regexp_extract(l.stjah, '^ *(\d+) *$', 1) AS INT) AS reversal_year,
    nullif(trim(l.stgrd, ' '), '') AS reversal_reason,
    nullif(trim(l.xreversal, ' '), '') AS reversal_indicator
FROM sightings f
JOIN sightings l USING (bukrs, gjahr, belnr)
WHERE f.extract_date = f.first_extract AND l.extract_date = l.last_extract
