"""DuckDB SQL restating the compaction counts."""

from starloom.sources.raw import RAW_KEYS


def _counts(table: str, keys: tuple[str, ...]) -> str:
    key = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS images,
       (SELECT count(*) FROM {table}) - count(*) AS copies,
       count(*) FILTER (place > 1 AND state IS NOT DISTINCT FROM before) AS unchanged,
       count(*) FILTER (place = 1 OR state IS DISTINCT FROM before) AS kept
FROM (SELECT row_number() OVER w AS place, state, lag(state) OVER w AS before
      FROM (SELECT DISTINCT {key}, extracted_at, to_json(t) AS state
            FROM (SELECT {key}, extracted_at, {{columns}} AS t FROM {table}))
      WINDOW w AS (PARTITION BY {key} ORDER BY extracted_at))"""


def _state(table: str, keys: tuple[str, ...]) -> str:
    columns = {
        "geo_country": "country", "geo_city": "city, country_id",
        "geo_address": "address, address2, district, city_id, postal_code, phone",
        "crm_customer": "store_id, first_name, last_name, email, address_id, active, create_date",
        "hrm_store": "manager_staff_id, address_id",
        "hrm_staff": "first_name, last_name, address_id, email, store_id, active, username", "inv_category": "name",
        "inv_film": """title, description, release_year, language_id, original_language_id, rental_duration, rental_rate, length,
                       replacement_cost, rating, special_features""",
        "inv_film_category": "", "inv_inventory": "film_id, store_id",
        "sales_rental": "rental_date, inventory_id, customer_id, return_date, staff_id",
        "sales_payment": "customer_id, staff_id, rental_id, amount, payment_date",
    }[table]
    names = [c.strip() for c in columns.split(",") if c.strip()] + ["last_update"]
    return _counts(table, keys).replace("{columns}", "{" + ", ".join(f"'{c}': {c}" for c in names) + "}")


COMPACT_RAW_LAYER_SQL = " UNION ALL ".join(_state(t, k) for t, k in RAW_KEYS.items())
