"""DuckDB SQL restating the daily marts and the mart reports."""

from starloom.plans.reports_sql import STAR_CTES

MART_CTES = STAR_CTES + """
, dfact AS (SELECT *, CAST(rental_date AS DATE) AS rday FROM fact WHERE store_id IS NOT NULL),
m_product AS (
  SELECT rday AS rental_date, film_id, store_id, count(*) AS rentals, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
         avg(rental_duration_actual) AS avg_actual_days, sum(is_late) AS late_count
  FROM dfact GROUP BY ALL),
m_store AS (
  SELECT rday AS rental_date, store_id, count(*) AS rentals, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
         sum(is_late) AS late_count, count(*) FILTER (WHERE is_returned = 0) AS unreturned_count,
         CAST(coalesce(sum(replacement_cost) FILTER (WHERE is_returned = 0), 0) AS DECIMAL(18,2)) AS unreturned_cost,
         count(DISTINCT customer_id) AS customers,
         CAST(sum(amount) AS DOUBLE) / nullif(count(DISTINCT customer_id), 0) AS arpu
  FROM dfact GROUP BY ALL),
m_staff AS (
  SELECT rday AS rental_date, staff_id, store_id, count(*) AS rentals, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
         count(DISTINCT customer_id) AS customers, CAST(sum(amount) AS DOUBLE) / count(*) AS arpo
  FROM dfact GROUP BY ALL),
m_category AS (
  SELECT d.rday AS rental_date, fc.category_id, d.store_id, count(*) AS rentals,
         CAST(sum(d.amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT d.customer_id) AS customers,
         CAST(sum(d.amount) AS DOUBLE) / count(*) AS arpo,
         CAST(sum(d.amount) AS DOUBLE) / count(DISTINCT d.customer_id) AS arpu
  FROM dfact d LEFT JOIN film_cat fc ON fc.film_id = d.film_id GROUP BY ALL),
m_customer AS (
  SELECT d.rday AS rental_date, d.customer_id, d.store_id, t.tier AS class, count(*) AS rentals,
         CAST(sum(d.amount) AS DECIMAL(18,2)) AS revenue, sum(d.is_late) AS late_count,
         count(*) FILTER (WHERE d.is_returned = 0) AS unreturned_count,
         sum(coalesce(d.late_days, 0)) AS total_late_days
  FROM dfact d LEFT JOIN tiers t ON t.customer_id = d.customer_id GROUP BY ALL),
m_region AS (
  SELECT d.rday AS rental_date, g.city, g.country, count(DISTINCT d.customer_id) AS customers, count(*) AS rentals,
         CAST(sum(d.amount) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(d.amount) AS DOUBLE) / count(DISTINCT d.customer_id) AS arpu
  FROM dfact d LEFT JOIN cust_geo g ON g.customer_id = d.customer_id GROUP BY ALL)
"""

AGG_CUSTOMER_STAFF_SQL = MART_CTES + """
SELECT d.rday AS rental_date, d.customer_id, d.store_id, d.staff_id, t.tier AS class, count(*) AS rentals,
       CAST(sum(d.amount) AS DECIMAL(18,2)) AS revenue, sum(d.is_late) AS late_count
FROM dfact d LEFT JOIN tiers t ON t.customer_id = d.customer_id GROUP BY ALL
"""

AGG_CUSTOMER_SQL = MART_CTES + "SELECT * FROM m_customer"

AGG_PRODUCT_SQL = MART_CTES + "SELECT * FROM m_product"

AGG_STORE_SQL = MART_CTES + "SELECT * FROM m_store"

AGG_STAFF_SQL = MART_CTES + "SELECT * FROM m_staff"

AGG_DATE_CUSTOMER_SQL = MART_CTES + """
SELECT rday AS rental_date, customer_id, store_id, count(*) AS rentals, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM dfact GROUP BY ALL
"""

AGG_DATE_CUMULATIVE_SQL = MART_CTES + """
, per AS (SELECT rday AS rental_date, store_id, count(*) AS rentals, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue,
                 sum(is_late) AS late_count FROM dfact GROUP BY ALL)
SELECT rental_date, store_id, rentals, revenue, late_count, round(100.0 * late_count / rentals, 2) AS late_pct,
       CAST(sum(revenue) OVER (PARTITION BY store_id, year(rental_date) ORDER BY rental_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd_revenue
FROM per
"""

AGG_CATEGORY_SQL = MART_CTES + "SELECT * FROM m_category"

AGG_REGION_SQL = MART_CTES + "SELECT * FROM m_region"

AGG_REGION_ACTIVE_RATE_SQL = MART_CTES + """
, active AS (
  SELECT d.rday AS rental_date, g.city_id, count(DISTINCT d.customer_id) AS active_customers
  FROM dfact d JOIN cust_geo g ON g.customer_id = d.customer_id WHERE g.city_id IS NOT NULL GROUP BY ALL),
sizes AS (SELECT city_id, count(*) AS city_customers FROM cust_geo WHERE city_id IS NOT NULL GROUP BY 1)
SELECT a.rental_date, a.city_id, a.active_customers, s.city_customers,
       round(100.0 * a.active_customers / s.city_customers, 2) AS active_pct
FROM active a LEFT JOIN sizes s ON s.city_id = a.city_id
"""

MART_TOP_FILMS_SQL = MART_CTES + """
, per AS (SELECT film_id, sum(rentals) AS rentals, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
          FROM m_product WHERE year(rental_date) BETWEEN 2024 AND 2025 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p.rentals DESC, p.film_id) AS INTEGER) AS rank, p.film_id, f.title,
       fc.category, p.rentals, p.revenue
FROM per p LEFT JOIN cur_film f ON f.film_id = p.film_id LEFT JOIN film_cat fc ON fc.film_id = p.film_id
ORDER BY p.rentals DESC, p.film_id LIMIT 10
"""

MART_TOP_CATEGORIES_SQL = MART_CTES + """
, per AS (SELECT category_id, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, sum(rentals) AS rentals
          FROM m_category WHERE year(rental_date) BETWEEN 2024 AND 2025 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p.revenue DESC, p.category_id ASC NULLS LAST) AS INTEGER) AS rank,
       p.category_id, c.name AS category, p.revenue, p.rentals
FROM per p LEFT JOIN cur_category c ON c.category_id = p.category_id
ORDER BY p.revenue DESC, p.category_id ASC NULLS LAST LIMIT 5
"""

MART_STORE_YEARLY_SQL = MART_CTES + """
SELECT store_id, year(rental_date) AS year, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, sum(rentals) AS rentals
FROM m_store GROUP BY ALL
"""

MART_FAVOURITE_CATEGORIES_SQL = MART_CTES + """
, per AS (SELECT category_id, sum(customers) AS customer_days, sum(rentals) AS rentals,
                 CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
          FROM m_category WHERE year(rental_date) BETWEEN 2024 AND 2025 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY customer_days DESC, category_id ASC NULLS LAST) AS INTEGER) AS rank, *
FROM per ORDER BY customer_days DESC, category_id ASC NULLS LAST LIMIT 10
"""

FACT_COVERAGE_MONTHLY_SQL = MART_CTES + """
, pairs AS (SELECT DISTINCT i.film_id, i.store_id FROM cur_inventory i JOIN cur_film f ON f.film_id = i.film_id),
dates AS (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, film_id, store_id FROM pairs CROSS JOIN dates
"""

STOCKED_NOT_RENTED_SQL = MART_CTES + """
, stocked AS (SELECT DISTINCT i.film_id FROM cur_inventory i JOIN cur_film f ON f.film_id = i.film_id
              WHERE i.store_id = 1),
rented AS (SELECT film_id FROM fact WHERE store_id = 1 AND year = 2024 AND month = 6)
SELECT s.film_id, f.title FROM stocked s LEFT JOIN cur_film f ON f.film_id = s.film_id
WHERE s.film_id NOT IN (SELECT film_id FROM rented WHERE film_id IS NOT NULL)
"""

MART_TIER_QUARTERLY_SQL = MART_CTES + """
SELECT year(rental_date) AS year, quarter(rental_date) AS quarter, class,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, sum(rentals) AS rentals
FROM m_customer GROUP BY ALL
"""

MART_TOP_REGIONS_SQL = MART_CTES + """
, per AS (SELECT city, country, sum(customers) AS customer_days, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
                 avg(arpu) AS avg_daily_arpu FROM m_region GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY customer_days DESC, city ASC NULLS LAST, country ASC NULLS LAST) AS INTEGER)
       AS rank, * FROM per
ORDER BY customer_days DESC, city ASC NULLS LAST, country ASC NULLS LAST LIMIT 20
"""

MART_STAFF_MONTHLY_SQL = MART_CTES + """
SELECT staff_id, store_id, year(rental_date) AS year, month(rental_date) AS month,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, sum(rentals) AS rentals, avg(arpo) AS avg_daily_arpo
FROM m_staff GROUP BY ALL
"""

MART_STORE_RISK_SQL = MART_CTES + """
SELECT store_id, sum(unreturned_count) AS unreturned_count, CAST(sum(unreturned_cost) AS DECIMAL(18,2)) AS unreturned_cost
FROM m_store GROUP BY 1
"""

MART_STORE_ARPU_SQL = MART_CTES + """
SELECT store_id, year(rental_date) AS year, month(rental_date) AS month, avg(arpu) AS avg_daily_arpu
FROM m_store GROUP BY ALL
"""
