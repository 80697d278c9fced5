"""DuckDB SQL restating the fact loads, tiers and calendar."""

from starloom.plans.reports_sql import STAR_CTES

_FACT_COLUMNS = """rental_id, rental_date_key, return_date_key, payment_date_key, customer_id, film_id, store_id,
       staff_id, amount, rental_duration_expected, rental_duration_actual, late_days, is_late, is_returned,
       replacement_cost"""

LOAD_FACT_SALE_SQL = STAR_CTES + f"SELECT {_FACT_COLUMNS} FROM fact"

FACT_SALE_NATURAL_SQL = STAR_CTES + """
SELECT rental_id, rental_date_key, nullif(return_date_key, -1) AS return_date_key,
       nullif(payment_date_key, -1) AS payment_date_key, customer_id, film_id, store_id, staff_id, amount,
       rental_duration_expected, rental_duration_actual, late_days, is_late, is_returned, replacement_cost
FROM fact
"""

FACT_SALE_PAYMENT_GRAIN_SQL = STAR_CTES + """
SELECT p.payment_id, f.rental_id, f.rental_date_key, f.return_date_key,
       CAST(strftime(p.payment_date, '%Y%m%d') AS INTEGER) AS payment_date_key, f.customer_id, f.film_id,
       f.store_id, f.staff_id, p.amount, f.rental_duration_expected, f.rental_duration_actual, f.late_days,
       f.is_late, f.is_returned, f.replacement_cost
FROM cur_payment p JOIN fact f ON f.rental_id = p.rental_id
"""

PAYMENTS_PER_RENTAL_SQL = STAR_CTES + "SELECT rental_id, amount, first_payment_date, payment_count FROM paid"

CUSTOMER_TIER_PERCENTILE_SQL = STAR_CTES + "SELECT customer_id, spend, tier FROM tiers"

CUSTOMER_TIER_DECILE_SQL = STAR_CTES + """
, d AS (SELECT customer_id, spend, ntile(10) OVER (ORDER BY spend DESC, customer_id) AS decile FROM spend)
SELECT ids.customer_id, coalesce(d.spend, 0) AS spend, CAST(d.decile AS INTEGER) AS decile,
       CASE WHEN d.decile = 1 THEN 'Gold' WHEN d.decile BETWEEN 2 AND 4 THEN 'Silver' ELSE 'Bronze' END AS tier
FROM (SELECT DISTINCT customer_id FROM crm_customer) ids LEFT JOIN d ON d.customer_id = ids.customer_id
"""

CUSTOMER_TIER_DECILE_FLOOR_SQL = STAR_CTES + """
, d AS (SELECT customer_id, spend, ntile(10) OVER (ORDER BY spend DESC, customer_id) AS decile FROM spend),
c AS (SELECT min(spend) FILTER (WHERE decile = 1) AS cut1, min(spend) FILTER (WHERE decile <= 3) AS cut3 FROM d)
SELECT ids.customer_id, coalesce(s.spend, 0) AS spend,
       CASE WHEN coalesce(s.spend, 0) >= (SELECT cut1 FROM c) THEN 'Gold'
            WHEN coalesce(s.spend, 0) >= (SELECT cut3 FROM c) THEN 'Silver' ELSE 'Bronze' END AS tier
FROM (SELECT DISTINCT customer_id FROM crm_customer) ids LEFT JOIN spend s ON s.customer_id = ids.customer_id
"""

BUILD_CALENDAR_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, dayofweek(d) + 1 AS day_of_week,
       dayname(d) AS day_name, day(d) AS day_of_month, dayofyear(d) AS day_of_year, weekofyear(d) AS week_of_year,
       month(d) AS month_of_year, monthname(d) AS month_name, quarter(d) AS quarter_of_year, year(d) AS year,
       dayofweek(d) IN (0, 6) AS is_weekend,
       strftime(d, '%m-%d') IN ('01-01', '04-30', '05-01', '09-02', '11-24', '12-25') AS is_special_day,
       CASE strftime(d, '%m-%d') WHEN '01-01' THEN 'New Year''s Day' WHEN '04-30' THEN 'Reunification Day'
            WHEN '05-01' THEN 'International Labour Day' WHEN '09-02' THEN 'National Day'
            WHEN '11-24' THEN 'Vietnamese Culture Day' WHEN '12-25' THEN 'Christmas Day' END AS special_day
FROM days
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, false, false, NULL
"""
