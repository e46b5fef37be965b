WITH days AS (
    SELECT
        DATE '2022-01-01' + offset_days::INT AS cal_date,
        year(cal_date)::INT AS cal_year,
        quarter(cal_date)::INT AS cal_quarter,
        month(cal_date)::INT AS cal_month,
        day(cal_date)::INT AS cal_day,
        weekofyear(cal_date)::INT AS iso_week,
        strftime(cal_date, '%Y%m')::INT AS year_month,
        (dayofweek(cal_date) + 1)::INT AS weekday_no,
        ['Domingo', 'Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado'][weekday_no]
            AS weekday_name,
        ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
            'Octubre', 'Noviembre', 'Diciembre'][cal_month] AS month_name,
        left(month_name, 3) || ' ' || cal_year AS month_label,
        isodow(cal_date) > 5 AS is_weekend
    FROM range(DATE '2027-09-05' - DATE '2022-01-01') AS offsets (offset_days)
), flagged AS (
    SELECT days.*, holiday_date IS NOT NULL AS is_holiday, holiday_name,
        NOT is_weekend AND NOT is_holiday AS is_business_day
    FROM days LEFT JOIN holidays ON holiday_date = cal_date
), business AS (
    SELECT * FROM flagged WHERE is_business_day
)
SELECT d.*,
    CASE WHEN is_business_day THEN (
        SELECT count(*) FROM business b
        WHERE b.year_month = d.year_month AND b.cal_date <= d.cal_date
    ) END::INT AS business_day_no,
    (SELECT count(*) FROM business b WHERE b.year_month = d.year_month)::INT
        AS business_days_in_month,
    (SELECT min(b.cal_date) FROM business b WHERE b.cal_date >= d.cal_date) AS next_business_day
FROM flagged d
