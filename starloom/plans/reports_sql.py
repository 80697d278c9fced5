"""DuckDB SQL restating the star reports.

Each constant restates one report in plain SQL over the raw tables, which
are registered as views under their own names.  The test suite runs both and
compares; the SQL is a second, independent statement of what each report
returns.  ``STAR_CTES`` reduces every raw table to current images and builds
the rental fact, film categories, customer geography and tiers.
"""

STAR_CTES = """
WITH
cur_rental AS (SELECT * FROM sales_rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY extracted_at DESC) = 1),
cur_payment AS (SELECT * FROM sales_payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY extracted_at DESC) = 1),
cur_inventory AS (SELECT * FROM inv_inventory QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY extracted_at DESC) = 1),
cur_film AS (SELECT * FROM inv_film QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY extracted_at DESC) = 1),
cur_film_category AS (SELECT DISTINCT film_id, category_id FROM inv_film_category),
cur_category AS (SELECT * FROM inv_category QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY extracted_at DESC) = 1),
cur_customer AS (SELECT * FROM crm_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1),
cur_address AS (SELECT * FROM geo_address QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY extracted_at DESC) = 1),
cur_city AS (SELECT * FROM geo_city QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY extracted_at DESC) = 1),
cur_country AS (SELECT * FROM geo_country QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY extracted_at DESC) = 1),
cur_store AS (SELECT * FROM hrm_store QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY extracted_at DESC) = 1),
cur_staff AS (SELECT * FROM hrm_staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY extracted_at DESC) = 1),
paid AS (
  SELECT rental_id, CAST(sum(amount) AS DECIMAL(18,2)) AS amount, min(payment_date) AS first_payment_date,
         count(*) AS payment_count
  FROM cur_payment WHERE rental_id IS NOT NULL GROUP BY rental_id),
fact AS (
  SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, r.staff_id, r.inventory_id,
         i.film_id, i.store_id,
         CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER) AS rental_date_key,
         coalesce(CAST(strftime(r.return_date, '%Y%m%d') AS INTEGER), -1) AS return_date_key,
         coalesce(CAST(strftime(p.first_payment_date, '%Y%m%d') AS INTEGER), -1) AS payment_date_key,
         CAST(coalesce(p.amount, 0) AS DECIMAL(18,2)) AS amount,
         f.rental_duration AS rental_duration_expected,
         CASE WHEN r.return_date IS NOT NULL
              THEN date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) END AS rental_duration_actual,
         CASE WHEN r.return_date IS NOT NULL
              THEN greatest(0, date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - f.rental_duration) END AS late_days,
         CASE WHEN r.return_date IS NOT NULL
               AND date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) > f.rental_duration
              THEN 1 ELSE 0 END AS is_late,
         CASE WHEN r.return_date IS NOT NULL THEN 1 ELSE 0 END AS is_returned,
         f.replacement_cost,
         year(r.rental_date) AS year, quarter(r.rental_date) AS quarter, month(r.rental_date) AS month,
         CAST(r.rental_date AS DATE) AS rental_day
  FROM cur_rental r
  LEFT JOIN paid p ON p.rental_id = r.rental_id
  LEFT JOIN cur_inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN cur_film f ON f.film_id = i.film_id),
film_cat AS (
  SELECT m.film_id, m.category_id, c.name AS category
  FROM (SELECT film_id, min(category_id) AS category_id FROM cur_film_category GROUP BY film_id) m
  LEFT JOIN cur_category c ON c.category_id = m.category_id),
geo AS (
  SELECT a.address_id, a.address, a.district, a.postal_code, a.phone, a.city_id, ci.city, ci.country_id, co.country
  FROM cur_address a LEFT JOIN cur_city ci ON ci.city_id = a.city_id
  LEFT JOIN cur_country co ON co.country_id = ci.country_id),
cust_geo AS (
  SELECT c.customer_id, c.address_id, g.city_id, g.city, g.country
  FROM cur_customer c LEFT JOIN geo g ON g.address_id = c.address_id),
spend AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS spend FROM cur_payment GROUP BY customer_id),
cuts AS (SELECT round(quantile_cont(spend, 0.9), 2) AS c90, round(quantile_cont(spend, 0.7), 2) AS c70 FROM spend),
tiers AS (
  SELECT ids.customer_id, coalesce(s.spend, 0) AS spend,
         CASE WHEN coalesce(s.spend, 0) >= (SELECT c90 FROM cuts) THEN 'Gold'
              WHEN coalesce(s.spend, 0) >= (SELECT c70 FROM cuts) THEN 'Silver' ELSE 'Bronze' END AS tier
  FROM (SELECT DISTINCT customer_id FROM crm_customer) ids LEFT JOIN spend s ON s.customer_id = ids.customer_id)
"""

FILM_POPULARITY_RANK_SQL = STAR_CTES + """
, monthly AS (
  SELECT f.year, f.month, fc.category, fi.title, count(*) AS rentals
  FROM fact f LEFT JOIN film_cat fc ON fc.film_id = f.film_id LEFT JOIN cur_film fi ON fi.film_id = f.film_id
  GROUP BY ALL)
SELECT year, month, category, title, rentals,
       CAST(rank() OVER (PARTITION BY year, category ORDER BY rentals DESC) AS INTEGER) AS rank
FROM monthly
"""

TOP_CATEGORIES_SHARE_SQL = STAR_CTES + """
, per AS (
  SELECT fc.category, CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS rentals
  FROM fact f LEFT JOIN film_cat fc ON fc.film_id = f.film_id
  WHERE f.year BETWEEN 2024 AND 2025 GROUP BY fc.category)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, revenue, rentals, round(revenue / rentals, 2) AS avg_per_rental,
       round(100.0 * CAST(revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM per) AS DOUBLE), 2) AS pct_of_total
FROM per ORDER BY revenue DESC, category ASC NULLS LAST LIMIT 5
"""

LATENESS_BY_DURATION_SQL = STAR_CTES + """
SELECT CASE WHEN rental_duration_expected <= 3 THEN '1-3 days' WHEN rental_duration_expected <= 5 THEN '4-5 days'
            ELSE '6+ days' END AS band,
       count(*) AS rentals, sum(is_late) AS late_count,
       round(100.0 * sum(is_late) / count(*), 2) AS late_pct,
       round(avg(late_days), 1) AS avg_late_days, max(late_days) AS max_late_days
FROM fact WHERE is_returned = 1 AND rental_duration_expected IS NOT NULL GROUP BY 1
"""

STORE_REVENUE_YOY_SQL = STAR_CTES + """
, per AS (SELECT store_id, year, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*) AS rentals
          FROM fact WHERE store_id IS NOT NULL GROUP BY ALL),
lagged AS (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY year) AS prev FROM per)
SELECT store_id, year, revenue, rentals, revenue - coalesce(prev, 0) AS change,
       round(100.0 * CAST(revenue - prev AS DOUBLE) / CAST(nullif(prev, 0) AS DOUBLE), 2) AS growth_pct
FROM lagged
"""

CATEGORY_REACH_RANK_SQL = STAR_CTES + """
, per AS (
  SELECT f.year, fc.category, count(DISTINCT f.customer_id) AS customers, count(*) AS rentals,
         CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue
  FROM fact f LEFT JOIN film_cat fc ON fc.film_id = f.film_id GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY customers DESC) AS INTEGER) AS rank FROM per
"""

IDLE_FILMS_SQL = STAR_CTES + """
, pairs AS (SELECT f.film_id, s.store_id FROM cur_film f CROSS JOIN (SELECT DISTINCT store_id FROM hrm_store) s),
last AS (SELECT film_id, store_id, max(rental_day) AS last_rental_date FROM fact GROUP BY ALL),
as_of_day AS (SELECT max(rental_day) AS d FROM fact)
SELECT p.film_id, p.store_id, l.last_rental_date,
       CAST(date_diff('day', l.last_rental_date, (SELECT d FROM as_of_day)) AS INTEGER) AS idle_days
FROM pairs p LEFT JOIN last l ON l.film_id = p.film_id AND l.store_id = p.store_id
WHERE l.last_rental_date IS NULL OR date_diff('day', l.last_rental_date, (SELECT d FROM as_of_day)) > 30
"""

TIER_REVENUE_SHARE_SQL = STAR_CTES + """
, per AS (
  SELECT t.tier, f.year, f.quarter, f.month, count(DISTINCT f.customer_id) AS customers, count(*) AS rentals,
         CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue, round(avg(f.amount), 2) AS avg_amount
  FROM fact f LEFT JOIN tiers t ON t.customer_id = f.customer_id GROUP BY ALL)
SELECT *, round(100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE), 2)
          AS pct_of_month
FROM per
"""

REGION_CUSTOMER_RANK_SQL = STAR_CTES + """
, per AS (
  SELECT g.country, g.city, count(DISTINCT f.customer_id) AS customers, count(*) AS rentals,
         CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue, round(avg(f.amount), 2) AS avg_amount
  FROM fact f LEFT JOIN cust_geo g ON g.customer_id = f.customer_id GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY customers DESC) AS INTEGER) AS rank FROM per
"""

STAFF_REVENUE_SHARE_SQL = STAR_CTES + """
, per AS (
  SELECT f.staff_id, f.year, s.store_id, count(*) AS rentals, count(DISTINCT f.customer_id) AS customers,
         CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue
  FROM fact f LEFT JOIN cur_staff s ON s.staff_id = f.staff_id
  WHERE f.year >= (SELECT max(year) FROM fact) - 2 GROUP BY ALL)
SELECT *, round(100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY store_id, year) AS DOUBLE), 2)
          AS pct_of_store
FROM per
"""

UNRETURNED_EXPOSURE_SQL = STAR_CTES + """
SELECT f.store_id, fc.category, count(*) AS open_count, CAST(sum(f.replacement_cost) AS DECIMAL(18,2)) AS total_cost,
       round(avg(f.replacement_cost), 2) AS avg_cost, min(f.rental_day) AS earliest_rental,
       CAST(date_diff('day', min(f.rental_day), (SELECT max(rental_day) FROM fact)) AS INTEGER) AS max_days_out
FROM fact f LEFT JOIN film_cat fc ON fc.film_id = f.film_id
WHERE f.store_id IS NOT NULL AND f.is_returned = 0 GROUP BY ALL
"""

STORE_ARPU_TREND_SQL = STAR_CTES + """
, per AS (SELECT store_id, year, month, count(DISTINCT customer_id) AS customers,
                 CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
          FROM fact WHERE store_id IS NOT NULL GROUP BY ALL),
a AS (SELECT *, CAST(revenue AS DOUBLE) / customers AS arpu_raw FROM per)
SELECT store_id, year, month, customers, revenue, round(arpu_raw, 2) AS arpu,
       round(arpu_raw - lag(arpu_raw) OVER (PARTITION BY store_id ORDER BY year, month), 2) AS arpu_change
FROM a
"""

STORE_CHURN_SQL = STAR_CTES + """
, last AS (SELECT store_id, customer_id, max(rental_day) AS last FROM fact WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT store_id, count(*) AS customers,
       count(*) FILTER (WHERE date_diff('day', last, (SELECT max(rental_day) FROM fact)) > 30) AS churned,
       round(100.0 * count(*) FILTER (WHERE date_diff('day', last, (SELECT max(rental_day) FROM fact)) > 30)
             / count(*), 2) AS churn_pct
FROM last GROUP BY store_id
"""

STORE_REVENUE_MOM_SQL = STAR_CTES + """
, per AS (SELECT store_id, year, month, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
          FROM fact WHERE store_id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY year, month) AS prev_revenue FROM per)
SELECT store_id, year, month, revenue, prev_revenue, revenue - coalesce(prev_revenue, 0) AS change,
       round(100.0 * CAST(revenue - prev_revenue AS DOUBLE) / CAST(nullif(prev_revenue, 0) AS DOUBLE), 2) AS growth_pct,
       CASE WHEN revenue > coalesce(prev_revenue, 0) THEN 'up' WHEN revenue < coalesce(prev_revenue, 0) THEN 'down'
            ELSE 'flat' END AS trend
FROM l
"""

CATEGORY_REVENUE_BY_YEAR_SQL = STAR_CTES + """
SELECT f.year, fc.category, CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS rentals
FROM fact f LEFT JOIN film_cat fc ON fc.film_id = f.film_id GROUP BY ALL
"""

STORE_REVENUE_BY_MONTH_SQL = STAR_CTES + """
SELECT f.year, f.month, f.store_id, g.city, CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS rentals
FROM fact f LEFT JOIN cur_store s ON s.store_id = f.store_id LEFT JOIN geo g ON g.address_id = s.address_id
WHERE f.store_id IS NOT NULL GROUP BY ALL
"""

TOP_STAFF_SQL = STAR_CTES + """
, per AS (SELECT staff_id, count(*) AS rentals, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue FROM fact GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p.revenue DESC, p.staff_id) AS INTEGER) AS rank, p.staff_id,
       s.first_name || ' ' || s.last_name AS full_name, s.store_id, p.rentals, p.revenue
FROM per p LEFT JOIN cur_staff s ON s.staff_id = p.staff_id
ORDER BY p.revenue DESC, p.staff_id LIMIT 10
"""

LATENESS_BY_CATEGORY_SQL = STAR_CTES + """
SELECT fc.category, count(*) AS rentals, sum(f.is_late) AS late_count,
       round(100.0 * sum(f.is_late) / count(*), 2) AS late_pct, round(avg(f.late_days), 2) AS avg_late_days
FROM fact f LEFT JOIN film_cat fc ON fc.film_id = f.film_id WHERE f.is_returned = 1 GROUP BY 1
"""

TIER_SUMMARY_SQL = STAR_CTES + """
SELECT t.tier, count(DISTINCT f.customer_id) AS customers, CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue,
       round(avg(f.amount), 2) AS avg_amount
FROM fact f LEFT JOIN tiers t ON t.customer_id = f.customer_id GROUP BY 1
"""

MONTHLY_OVERVIEW_SQL = STAR_CTES + """
SELECT year, month, count(*) AS rentals, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE is_returned = 0) AS open_count, sum(is_late) AS late_count
FROM fact WHERE year BETWEEN 2020 AND 2025 GROUP BY ALL
"""

RENTAL_STATUS_SQL = STAR_CTES + """
SELECT f.rental_id, f.customer_id, f.rental_day AS rental_date, fi.title, f.amount,
       CASE WHEN f.is_returned = 0 THEN 'open' WHEN f.is_late = 1 THEN 'late' ELSE 'on time' END AS status
FROM fact f LEFT JOIN cur_film fi ON fi.film_id = f.film_id WHERE f.customer_id IN (1)
"""
