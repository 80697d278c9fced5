"""DuckDB SQL restating the data-quality checks and profiles."""

from starloom.plans.reports_sql import STAR_CTES

_CENSUS_PARTS = [
    ("geo_country", "country_id"), ("geo_city", "city_id"), ("geo_address", "address_id"),
    ("crm_customer", "customer_id"), ("hrm_store", "store_id"), ("hrm_staff", "staff_id"),
    ("inv_category", "category_id"), ("inv_film", "film_id"), ("inv_film_category", "film_id, category_id"),
    ("inv_inventory", "inventory_id"), ("sales_rental", "rental_id"), ("sales_payment", "payment_id"),
]

TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, count(DISTINCT ({k})) AS current_rows, "
    f"count(*) - count(DISTINCT ({k})) AS historical_rows FROM {t}"
    for t, k in _CENSUS_PARTS
)

LOAD_DELTA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT ({k})) FILTER (WHERE extracted_at < TIMESTAMP '2023-01-01') "
    f"AS before_rows, count(DISTINCT ({k})) AS after_rows, count(DISTINCT ({k})) - count(DISTINCT ({k})) "
    f"FILTER (WHERE extracted_at < TIMESTAMP '2023-01-01') AS delta FROM {t}"
    for t, k in _CENSUS_PARTS
)

EXPECT_ROW_COUNTS_SQL = """
SELECT 'store_count' AS "check", CAST(count(DISTINCT store_id) AS DOUBLE) AS observed, 25.0 AS expected,
       count(DISTINCT store_id) = 25 AS passed FROM hrm_store
UNION ALL SELECT 'staff_count', count(DISTINCT staff_id), 75.0, count(DISTINCT staff_id) = 75 FROM hrm_staff
UNION ALL SELECT 'category_count', count(DISTINCT category_id), 16.0, count(DISTINCT category_id) = 16 FROM inv_category
UNION ALL SELECT 'customers', count(DISTINCT customer_id), 0.0, count(DISTINCT customer_id) > 0 FROM crm_customer
UNION ALL SELECT 'rentals', count(DISTINCT rental_id), 0.0, count(DISTINCT rental_id) > 0 FROM sales_rental
"""

RECONCILE_AMOUNTS_SQL = STAR_CTES + """
, src AS (
  SELECT sum(amount) FILTER (WHERE rental_id IN (SELECT rental_id FROM cur_rental)) AS matched,
         coalesce(sum(amount) FILTER (WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM cur_rental)), 0)
           AS orphan
  FROM cur_payment)
SELECT 'revenue' AS "check", CAST((SELECT sum(amount) FROM fact) AS DOUBLE) AS observed,
       CAST(matched AS DOUBLE) AS expected, abs((SELECT sum(amount) FROM fact) - matched) < 0.01 AS passed FROM src
UNION ALL
SELECT 'payments_without_rental', CAST(orphan AS DOUBLE), 0.0, orphan = 0 FROM src
"""

ORPHAN_KEYS_SQL = STAR_CTES + """
SELECT 'customer' AS "check",
       CAST(count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM cur_customer)) AS DOUBLE) AS observed,
       0.0 AS expected, count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM cur_customer)) = 0 AS passed
FROM fact
UNION ALL
SELECT 'product', count(*) FILTER (WHERE film_id IS NULL OR film_id NOT IN (SELECT film_id FROM cur_film)), 0.0,
       count(*) FILTER (WHERE film_id IS NULL OR film_id NOT IN (SELECT film_id FROM cur_film)) = 0 FROM fact
UNION ALL
SELECT 'store', count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM cur_store)), 0.0,
       count(*) FILTER (WHERE store_id IS NULL OR store_id NOT IN (SELECT store_id FROM cur_store)) = 0 FROM fact
UNION ALL
SELECT 'staff', count(*) FILTER (WHERE staff_id NOT IN (SELECT staff_id FROM cur_staff)), 0.0,
       count(*) FILTER (WHERE staff_id NOT IN (SELECT staff_id FROM cur_staff)) = 0 FROM fact
"""

DATE_COVERAGE_SQL = STAR_CTES + """
, cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS k
          FROM (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)
          UNION ALL SELECT -1)
SELECT 'rental_date' AS "check",
       CAST(count(*) FILTER (WHERE rental_date_key NOT IN (SELECT k FROM cal)) AS DOUBLE) AS observed,
       0.0 AS expected, count(*) FILTER (WHERE rental_date_key NOT IN (SELECT k FROM cal)) = 0 AS passed FROM fact
UNION ALL
SELECT 'payment_date', count(*) FILTER (WHERE payment_date_key NOT IN (SELECT k FROM cal)), 0.0,
       count(*) FILTER (WHERE payment_date_key NOT IN (SELECT k FROM cal)) = 0 FROM fact
"""

ACCEPTED_VALUES_SQL = STAR_CTES + """
SELECT rating AS value, count(*) AS films, rating IS NULL OR rating IN ('G', 'PG', 'PG-13', 'R', 'NC-17') AS accepted
FROM cur_film GROUP BY rating
"""

CHECK_RULES_SQL = STAR_CTES + """
SELECT 'payment_amount_non_negative' AS "check", CAST(count(*) FILTER (WHERE amount < 0) AS DOUBLE) AS observed,
       0.0 AS expected, count(*) FILTER (WHERE amount < 0) = 0 AS passed FROM cur_payment
UNION ALL
SELECT 'customer_email_pattern',
       count(*) FILTER (WHERE NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')), 0.0,
       count(*) FILTER (WHERE NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')) = 0 FROM cur_customer
UNION ALL
SELECT 'customer_first_name_not_blank', count(*) FILTER (WHERE trim(first_name) = ''), 0.0,
       count(*) FILTER (WHERE trim(first_name) = '') = 0 FROM cur_customer
UNION ALL
SELECT 'rental_return_after_start', count(*) FILTER (WHERE return_date < rental_date), 0.0,
       count(*) FILTER (WHERE return_date < rental_date) = 0 FROM cur_rental
"""

DUPLICATE_KEYS_SQL = STAR_CTES + """
SELECT 'film_category.film_id' AS "check", CAST(film_id AS VARCHAR) AS key_value,
       count(DISTINCT category_id) AS occurrences
FROM cur_film_category GROUP BY film_id HAVING count(DISTINCT category_id) > 1
UNION ALL
SELECT 'customer.email', lower(trim(email)), count(DISTINCT customer_id)
FROM cur_customer WHERE email IS NOT NULL GROUP BY lower(trim(email)) HAVING count(DISTINCT customer_id) > 1
"""

FACT_PROFILE_SQL = STAR_CTES + """
SELECT count(*) AS rows, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, avg(rental_duration_actual) AS avg_actual_days,
       sum(is_late) AS late_count, count(*) FILTER (WHERE is_returned = 0) AS open_count
FROM fact
"""
