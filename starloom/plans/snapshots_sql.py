"""DuckDB SQL restating the snapshots day by day and month by month."""

STORE_STOCK_DAILY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
landed AS (SELECT inventory_id, CAST(extracted_at AS DATE) AS d, arg_max(store_id, extracted_at) AS store_id
           FROM inv_inventory GROUP BY ALL),
place AS (SELECT *, lead(d, 1, DATE '9999-12-31') OVER (PARTITION BY inventory_id ORDER BY d) AS until FROM landed),
held AS (SELECT days.d, p.store_id, p.inventory_id FROM days JOIN place p ON days.d >= p.d AND days.d < p.until),
rented AS (SELECT inventory_id, CAST(rental_date AS DATE) AS a, coalesce(CAST(return_date AS DATE), DATE '9999-12-31') AS b
           FROM (SELECT * FROM sales_rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY extracted_at DESC) = 1)),
gone AS (SELECT DISTINCT days.d, r.inventory_id FROM days JOIN rented r ON days.d >= r.a AND days.d < r.b)
SELECT h.d AS date, h.store_id, count(*) AS copies_held, count(g.inventory_id) AS copies_out,
       count(*) - count(g.inventory_id) AS copies_free, count(g.inventory_id) / count(*) AS out_share
FROM held h LEFT JOIN gone g ON g.d = h.d AND g.inventory_id = h.inventory_id GROUP BY h.d, h.store_id
"""

RESTATED_MONTHLY_REVENUE_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', payment_date) AS m FROM sales_payment),
cur AS (SELECT * FROM sales_payment QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY extracted_at DESC) = 1),
then_ AS (SELECT m, payment_id, payment_date, amount FROM months JOIN sales_payment ON extracted_at < m + INTERVAL 1 MONTH + INTERVAL 1 DAY
          QUALIFY row_number() OVER (PARTITION BY m, payment_id ORDER BY extracted_at DESC) = 1),
closed AS (SELECT m, payment_id, amount FROM then_ WHERE date_trunc('month', payment_date) = m),
now_ AS (SELECT date_trunc('month', payment_date) AS m, payment_id, amount FROM cur),
landed AS (SELECT payment_id, min(extracted_at) AS first FROM sales_payment GROUP BY ALL)
SELECT CAST(year(m) AS INT) AS year, CAST(month(m) AS INT) AS month, coalesce(sum(c.amount), 0) AS closed_revenue,
       coalesce(sum(n.amount), 0) AS current_revenue, coalesce(sum(n.amount), 0) - coalesce(sum(c.amount), 0) AS difference,
       count(*) FILTER (n.payment_id IS NOT NULL AND l.first >= m + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS late_payments,
       count(*) FILTER (c.amount <> n.amount) AS corrected_payments
FROM closed c FULL JOIN now_ n USING (m, payment_id) JOIN landed l USING (payment_id) GROUP BY m
"""
