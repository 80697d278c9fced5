"""DuckDB SQL restating the ingestion jobs."""

from starloom.plans.reports_sql import STAR_CTES

LATEST_IMAGE_PER_KEY_SQL = STAR_CTES + "SELECT * FROM cur_rental"

EXTRACT_CHANGED_SINCE_SQL = """
SELECT * FROM sales_payment
WHERE last_update > TIMESTAMP '2000-01-01 00:00:00' AND last_update <= TIMESTAMP '2023-01-01 00:00:00'
"""

_SPLIT = """
WITH tgt AS (SELECT * FROM crm_customer WHERE extracted_at < TIMESTAMP '2023-01-01'
             QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1),
inc AS (SELECT * FROM crm_customer WHERE extracted_at >= TIMESTAMP '2023-01-01'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1)
"""

INSERT_MISSING_KEYS_SQL = _SPLIT + """
SELECT * FROM tgt UNION ALL SELECT * FROM inc WHERE customer_id NOT IN (SELECT customer_id FROM tgt)
"""

UPSERT_BY_KEY_SQL = _SPLIT + """
SELECT * FROM tgt WHERE customer_id NOT IN (SELECT customer_id FROM inc) UNION ALL SELECT * FROM inc
"""

HR_DOMAIN_GEOGRAPHY_SQL = STAR_CTES + """
SELECT g.address_id, g.address, g.city_id, g.city, g.country_id, g.country FROM geo g
WHERE g.address_id IN (SELECT address_id FROM cur_staff UNION SELECT address_id FROM cur_store)
"""

SYNC_FILM_TEXT_SQL = STAR_CTES + "SELECT film_id, title, description FROM cur_film"

STAMP_CUSTOMER_UPDATES_SQL = STAR_CTES + """
, b AS (SELECT * FROM crm_customer WHERE extracted_at < TIMESTAMP '2023-01-01'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1),
j AS (SELECT a.customer_id, b.customer_id IS NULL OR a.store_id IS DISTINCT FROM b.store_id
             OR a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name
             OR a.email IS DISTINCT FROM b.email OR a.address_id IS DISTINCT FROM b.address_id
             OR a.active IS DISTINCT FROM b.active OR a.create_date IS DISTINCT FROM b.create_date AS changed,
             b.last_update AS old_stamp
      FROM cur_customer a LEFT JOIN b ON b.customer_id = a.customer_id)
SELECT customer_id, changed, CASE WHEN changed THEN TIMESTAMP '2026-04-01 00:00:00' ELSE old_stamp END AS modified_at
FROM j
"""

FK_RESTRICT_REPORT_SQL = STAR_CTES + """
SELECT 'payment.rental_id' AS relation, payment_id AS child_id, rental_id AS parent_id FROM cur_payment
WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM cur_rental)
UNION ALL
SELECT 'rental.inventory_id', rental_id, inventory_id FROM cur_rental
WHERE inventory_id NOT IN (SELECT inventory_id FROM cur_inventory)
"""

STAGE_STORE_GEOGRAPHY_SQL = STAR_CTES + """
SELECT s.store_id, s.manager_staff_id, s.address_id, g.address, g.district, g.postal_code, g.phone, g.city_id,
       g.city, g.country_id, g.country
FROM cur_store s LEFT JOIN geo g ON g.address_id = s.address_id
"""

SPLIT_DOMAINS_SQL = STAR_CTES + """
, hr_address AS (SELECT * FROM cur_address WHERE address_id IN (SELECT address_id FROM cur_staff UNION SELECT address_id FROM cur_store)),
hr_city AS (SELECT * FROM cur_city WHERE city_id IN (SELECT city_id FROM hr_address)),
hr_country AS (SELECT * FROM cur_country WHERE country_id IN (SELECT country_id FROM hr_city)),
n(domain, table_name, rows) AS (
SELECT 'Sales', 'rental', count(DISTINCT rental_id) FROM sales_rental UNION ALL SELECT 'Sales', 'payment', count(DISTINCT payment_id) FROM sales_payment
UNION ALL SELECT 'CRM', 'customer', count(DISTINCT customer_id) FROM crm_customer UNION ALL SELECT 'CRM', 'address', count(*) FROM cur_address
UNION ALL SELECT 'CRM', 'city', count(*) FROM cur_city UNION ALL SELECT 'CRM', 'country', count(*) FROM cur_country
UNION ALL SELECT 'Inventory', 'film', count(DISTINCT film_id) FROM inv_film UNION ALL SELECT 'Inventory', 'category', count(DISTINCT category_id) FROM inv_category
UNION ALL SELECT 'Inventory', 'film_category', count(DISTINCT (film_id, category_id)) FROM inv_film_category
UNION ALL SELECT 'Inventory', 'inventory', count(DISTINCT inventory_id) FROM inv_inventory
UNION ALL SELECT 'HRM', 'staff', count(*) FROM cur_staff UNION ALL SELECT 'HRM', 'store', count(*) FROM cur_store
UNION ALL SELECT 'HRM', 'address', count(*) FROM hr_address UNION ALL SELECT 'HRM', 'city', count(*) FROM hr_city
UNION ALL SELECT 'HRM', 'country', count(*) FROM hr_country)
SELECT * FROM n
"""

#: The models' columns; those of linked tables are told by the query below.
_MODELS = {
    "customer": ("cur_customer", "customer_id, first_name, last_name, email, address_id, active, store_id"),
    "staff": ("cur_staff", "staff_id, first_name, last_name, email, username, store_id, address_id, active"),
    "store": ("(SELECT s.*, g.address, g.district, g.city, g.country FROM cur_store s LEFT JOIN geo g USING (address_id))",
              "store_id, manager_staff_id, address_id, address, district, city, country"),
    "film": ("""(SELECT f.*, c.name AS category_name FROM cur_film f LEFT JOIN (SELECT DISTINCT film_id, category_id FROM inv_film_category) l USING (film_id)
                 LEFT JOIN (SELECT * FROM inv_category QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY extracted_at DESC) = 1) c
                 ON c.category_id = l.category_id)""",
             "film_id, title, description, release_year, language_id, rental_duration, rental_rate, replacement_cost, rating, category_name"),
    "rental": ("cur_rental", "rental_id, customer_id, inventory_id, staff_id, rental_date, return_date"),
    "payment": ("cur_payment", "payment_id, rental_id, customer_id, staff_id, amount, payment_date"),
}

CONFORM_STAGING_SQL = STAR_CTES + " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM {source}"
    for model, (source, columns) in _MODELS.items() for c in [*columns.split(", "), "extracted_at"])
