"""DuckDB SQL restating the operational reports and views."""

from starloom.plans.reports_sql import STAR_CTES

DAILY_CATEGORY_REVENUE_SQL = STAR_CTES + """
SELECT c.name AS category, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT p.rental_id) AS rentals
FROM cur_payment p JOIN cur_rental r ON r.rental_id = p.rental_id JOIN cur_inventory i ON i.inventory_id = r.inventory_id
JOIN cur_film_category fc ON fc.film_id = i.film_id JOIN cur_category c ON c.category_id = fc.category_id
WHERE CAST(p.payment_date AS DATE) = DATE '2024-06-15' GROUP BY c.name
"""

STORE_WEEKDAY_TRAFFIC_SQL = STAR_CTES + """
SELECT s.store_id, year(r.rental_date) AS year, month(r.rental_date) AS month,
       dayofweek(r.rental_date) + 1 AS weekday, dayname(r.rental_date) AS weekday_name, count(*) AS rentals
FROM cur_rental r JOIN cur_staff s ON s.staff_id = r.staff_id GROUP BY ALL
"""

DAILY_STORE_REVENUE_SQL = STAR_CTES + """
SELECT s.store_id, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS payments
FROM cur_payment p JOIN cur_staff s ON s.staff_id = p.staff_id
WHERE CAST(p.payment_date AS DATE) = DATE '2024-06-15' GROUP BY 1
"""

OPEN_RENTALS_SQL = STAR_CTES + """
SELECT r.rental_id, r.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, f.title, s.store_id,
       CAST(date_diff('day', CAST(r.rental_date AS DATE), (SELECT max(CAST(rental_date AS DATE)) FROM cur_rental))
            AS INTEGER) AS days_held
FROM cur_rental r JOIN cur_customer c ON c.customer_id = r.customer_id
JOIN cur_inventory i ON i.inventory_id = r.inventory_id JOIN cur_film f ON f.film_id = i.film_id
JOIN cur_staff s ON s.staff_id = r.staff_id
WHERE r.return_date IS NULL ORDER BY days_held DESC, r.rental_id
"""

LATE_RETURNS_SQL = STAR_CTES + """
SELECT r.rental_id, r.customer_id, f.title, f.rental_duration,
       CAST(date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) AS INTEGER) AS actual_days,
       CAST(date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - f.rental_duration AS INTEGER)
            AS late_days
FROM cur_rental r JOIN cur_inventory i ON i.inventory_id = r.inventory_id JOIN cur_film f ON f.film_id = i.film_id
WHERE r.rental_date >= TIMESTAMP '2024-01-01' AND r.rental_date < TIMESTAMP '2025-01-01' AND r.return_date IS NOT NULL
  AND date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) > f.rental_duration
"""

HOT_FILMS_SQL = STAR_CTES + """
, per AS (
  SELECT f.film_id, count(*) AS rentals
  FROM cur_rental r JOIN cur_inventory i ON i.inventory_id = r.inventory_id JOIN cur_film f ON f.film_id = i.film_id
  WHERE r.rental_date >= (SELECT max(rental_date) FROM cur_rental) - INTERVAL 30 DAY GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p.rentals DESC, p.film_id) AS INTEGER) AS rank, p.film_id, f.title, p.rentals
FROM per p JOIN cur_film f ON f.film_id = p.film_id ORDER BY p.rentals DESC, p.film_id LIMIT 10
"""

TOP_REVENUE_FILMS_SQL = STAR_CTES + """
, per AS (
  SELECT f.film_id, count(DISTINCT p.rental_id) AS rentals, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
  FROM cur_payment p JOIN cur_rental r ON r.rental_id = p.rental_id
  JOIN cur_inventory i ON i.inventory_id = r.inventory_id JOIN cur_film f ON f.film_id = i.film_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY p.revenue DESC, p.film_id) AS INTEGER) AS rank, p.film_id, f.title,
       f.rental_rate, p.rentals, p.revenue, round(p.revenue / p.rentals, 2) AS revenue_per_rental
FROM per p JOIN cur_film f ON f.film_id = p.film_id ORDER BY p.revenue DESC, p.film_id LIMIT 10
"""

LOW_STOCK_FILMS_SQL = STAR_CTES + """
, outc AS (SELECT DISTINCT inventory_id FROM cur_rental WHERE return_date IS NULL),
per AS (SELECT i.film_id, count(*) AS copies, count(o.inventory_id) AS copies_out
        FROM cur_inventory i LEFT JOIN outc o ON o.inventory_id = i.inventory_id GROUP BY 1)
SELECT p.film_id, f.title, f.rating, p.copies, p.copies_out, p.copies - p.copies_out AS copies_left
FROM per p JOIN cur_film f ON f.film_id = p.film_id WHERE p.copies - p.copies_out <= 2
"""

STAFF_DAILY_REVENUE_SQL = STAR_CTES + """
SELECT s.staff_id, s.first_name || ' ' || s.last_name AS full_name, s.store_id, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM cur_payment p JOIN cur_rental r ON r.rental_id = p.rental_id JOIN cur_staff s ON s.staff_id = r.staff_id
WHERE CAST(p.payment_date AS DATE) = DATE '2024-06-15' GROUP BY ALL
"""

STAFF_MONTHLY_REVENUE_SQL = STAR_CTES + """
SELECT s.staff_id, year(p.payment_date) AS year, month(p.payment_date) AS month,
       s.first_name || ' ' || s.last_name AS full_name, s.store_id, count(DISTINCT p.rental_id) AS rentals,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM cur_payment p JOIN cur_rental r ON r.rental_id = p.rental_id JOIN cur_staff s ON s.staff_id = r.staff_id
GROUP BY ALL
"""

STAFF_CUSTOMERS_SERVED_SQL = STAR_CTES + """
SELECT s.staff_id, s.first_name || ' ' || s.last_name AS full_name, s.store_id,
       count(DISTINCT r.customer_id) AS customers, count(*) AS rentals,
       round(count(*) / count(DISTINCT r.customer_id), 1) AS per_customer
FROM cur_rental r JOIN cur_staff s ON s.staff_id = r.staff_id GROUP BY ALL
"""

CUSTOMER_LIST_SQL = STAR_CTES + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS name, a.address, a.postal_code AS zip, a.phone,
       ci.city, co.country, CASE WHEN c.active THEN 'active' ELSE '' END AS notes, c.store_id
FROM cur_customer c JOIN cur_address a ON a.address_id = c.address_id JOIN cur_city ci ON ci.city_id = a.city_id
JOIN cur_country co ON co.country_id = ci.country_id
"""

STAFF_LIST_SQL = STAR_CTES + """
SELECT s.staff_id, s.first_name || ' ' || s.last_name AS name, a.address, a.postal_code AS zip, a.phone,
       ci.city, co.country, s.store_id
FROM cur_staff s JOIN cur_address a ON a.address_id = s.address_id JOIN cur_city ci ON ci.city_id = a.city_id
JOIN cur_country co ON co.country_id = ci.country_id
"""

SALES_BY_STORE_SQL = STAR_CTES + """
SELECT st.store_id, ci.city || ',' || co.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM cur_payment p JOIN cur_rental r ON r.rental_id = p.rental_id JOIN cur_inventory i ON i.inventory_id = r.inventory_id
JOIN cur_store st ON st.store_id = i.store_id JOIN cur_address a ON a.address_id = st.address_id
JOIN cur_city ci ON ci.city_id = a.city_id JOIN cur_country co ON co.country_id = ci.country_id
JOIN cur_staff m ON m.staff_id = st.manager_staff_id
GROUP BY ALL
"""

SALES_BY_CATEGORY_SQL = STAR_CTES + """
SELECT c.name AS category, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM cur_payment p JOIN cur_rental r ON r.rental_id = p.rental_id JOIN cur_inventory i ON i.inventory_id = r.inventory_id
JOIN cur_film_category fc ON fc.film_id = i.film_id JOIN cur_category c ON c.category_id = fc.category_id
GROUP BY 1
"""

REWARDS_REPORT_SQL = STAR_CTES + """
, per AS (SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total FROM cur_payment
          WHERE payment_date >= TIMESTAMP '2025-06-01' AND payment_date < TIMESTAMP '2025-07-01' GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, c.email, p.payments, p.total
FROM cur_customer c JOIN per p ON p.customer_id = c.customer_id WHERE p.payments > 7 AND p.total > 20.00
"""

CUSTOMER_BALANCES_SQL = STAR_CTES + """
, fees AS (
  SELECT r.customer_id, sum(f.rental_rate) AS fees,
         coalesce(sum(CASE WHEN r.return_date IS NOT NULL THEN greatest(0,
             date_diff('day', CAST(r.rental_date AS DATE), CAST(r.return_date AS DATE)) - f.rental_duration) END), 0)
           AS overdue
  FROM cur_rental r JOIN cur_inventory i ON i.inventory_id = r.inventory_id JOIN cur_film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMP '2025-12-31 23:59:59' GROUP BY 1),
paid_c AS (SELECT customer_id, sum(amount) AS paid FROM cur_payment WHERE payment_date <= TIMESTAMP '2025-12-31 23:59:59'
           GROUP BY 1)
SELECT c.customer_id,
       CAST(coalesce(f.fees, 0) + coalesce(f.overdue, 0) * 1.00 - coalesce(p.paid, 0) AS DECIMAL(18,2)) AS balance
FROM (SELECT DISTINCT customer_id FROM crm_customer) c LEFT JOIN fees f ON f.customer_id = c.customer_id
LEFT JOIN paid_c p ON p.customer_id = c.customer_id
"""

INVENTORY_IN_STOCK_SQL = STAR_CTES + """
SELECT i.inventory_id, NOT EXISTS (SELECT 1 FROM cur_rental r WHERE r.inventory_id = i.inventory_id
                                   AND r.return_date IS NULL) AS in_stock
FROM cur_inventory i
"""

INVENTORY_HOLDERS_SQL = STAR_CTES + """
, h AS (SELECT inventory_id, customer_id FROM cur_rental WHERE return_date IS NULL
        QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1)
SELECT i.inventory_id, h.customer_id FROM cur_inventory i LEFT JOIN h ON h.inventory_id = i.inventory_id
"""

FILMS_IN_STOCK_SQL = STAR_CTES + """
, outc AS (SELECT DISTINCT inventory_id FROM cur_rental WHERE return_date IS NULL)
SELECT i.film_id, i.store_id, count(*) FILTER (WHERE o.inventory_id IS NULL) AS in_stock_count
FROM cur_inventory i LEFT JOIN outc o ON o.inventory_id = i.inventory_id GROUP BY ALL
"""

FILMS_NOT_IN_STOCK_SQL = STAR_CTES + """
, outc AS (SELECT DISTINCT inventory_id FROM cur_rental WHERE return_date IS NULL)
SELECT i.film_id, i.store_id, count(o.inventory_id) AS out_count
FROM cur_inventory i LEFT JOIN outc o ON o.inventory_id = i.inventory_id GROUP BY ALL
"""
