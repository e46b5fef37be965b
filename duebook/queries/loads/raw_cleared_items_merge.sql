WITH taken AS (
    SELECT DISTINCT *,
        min(extract_date) OVER line AS first_extract, max(extract_date) OVER line AS last_extract
    FROM cleared_items
    WHERE extract_date = (SELECT min(extract_date) FROM cleared_items)
        OR augdt >= strftime(date_trunc('month', extract_date) - INTERVAL 1 MONTH, '%Y%m%d')
    WINDOW line AS (PARTITION BY mandt, bukrs, gjahr, belnr, buzei)
)
SELECT f.* EXCLUDE (extract_date) REPLACE (
    l.augdt AS augdt, l.augbl AS augbl, l.dmbtr AS dmbtr, l.wrbtr AS wrbtr, l.zfbdt AS zfbdt,
    l.zterm AS zterm, l.xarch AS xarch
)
FROM taken f JOIN taken l USING (mandt, bukrs, gjahr, belnr, buzei)
WHERE f.extract_date = f.first_extract AND l.extract_date = l.last_extract
