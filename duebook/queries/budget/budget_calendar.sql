-- uses: calendar_dimension
SELECT cal_date, date_trunc('month', cal_date)::DATE AS month_start,
    last_day(cal_date) AS month_end,
    max(if(business_day_no = 4, cal_date, NULL)) OVER (PARTITION BY year_month) AS cutoff,
    is_business_day,
    CASE
        WHEN NOT is_business_day THEN NULL
        WHEN business_day_no <= 3 THEN 'I0' || business_day_no
        WHEN business_days_in_month - business_day_no < 8
            THEN 'F0' || (business_days_in_month - business_day_no + 1)
        ELSE ['MLU', 'MMA', 'MMI', 'MJU', 'MVI'][isodow(cal_date)]
    END AS slot
FROM calendar_dimension
WHERE cal_date <= DATE '2027-08-31'
