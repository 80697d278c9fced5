"""DuckDB SQL restating which members to stage, and the versions of each history rule."""

from starloom.plans.reports_sql import STAR_CTES
from starloom.plans.restage import TRACKED

_NEW = """SELECT DISTINCT {key} FROM {table} WHERE extracted_at > TIMESTAMP '{since}'"""


def _new(table: str, key: str) -> str:
    return _NEW.format(table=table, key=key, since="2000-01-01" if table == "hrm_store" else "2025-01-01")


def _people(dim: str, table: str, key: str) -> str:
    """Each member against each table it depends on, whether or not anything changed."""
    current = f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extracted_at DESC) = 1)"
    start = f"SELECT '{dim}' AS dimension, m.{key} AS natural_id"
    at = f"{current} m JOIN cur_address a USING (address_id)"
    return f"""
{start}, '{table}' AS t FROM {current} m WHERE {key} IN ({_new(table, key)})
UNION ALL {start}, 'geo_address' FROM {current} m WHERE address_id IN ({_new('geo_address', 'address_id')})
UNION ALL {start}, 'geo_city' FROM {at} WHERE a.city_id IN ({_new('geo_city', 'city_id')})
UNION ALL {start}, 'geo_country' FROM {at} JOIN cur_city c USING (city_id) WHERE c.country_id IN ({_new('geo_country', 'country_id')})"""


DIMENSION_MEMBERS_TO_RESTAGE_SQL = STAR_CTES + f""", found AS (
{_people('dim_customer', 'crm_customer', 'customer_id')}
UNION ALL {_people('dim_staff', 'hrm_staff', 'staff_id')}
UNION ALL {_people('dim_store', 'hrm_store', 'store_id')}
UNION ALL SELECT 'dim_store', store_id, 'hrm_staff' FROM cur_store WHERE manager_staff_id IN ({_new('hrm_staff', 'staff_id')})
UNION ALL SELECT 'dim_product', film_id, 'inv_film' FROM cur_film WHERE film_id IN ({_new('inv_film', 'film_id')})
UNION ALL SELECT 'dim_product', film_id, 'inv_film_category' FROM cur_film WHERE film_id IN ({_new('inv_film_category', 'film_id')})
UNION ALL SELECT 'dim_product', film_id, 'inv_category' FROM cur_film
          WHERE film_id IN (SELECT film_id FROM inv_film_category WHERE category_id IN ({_new('inv_category', 'category_id')}))
UNION ALL SELECT 'dim_product', film_id, 'inv_inventory' FROM cur_film
          WHERE film_id IN (SELECT film_id FROM inv_inventory WHERE inventory_id IN ({_new('inv_inventory', 'inventory_id')})))
SELECT dimension, natural_id, array_to_string(list_sort(list(DISTINCT t)), ',') AS changed_tables FROM found GROUP BY ALL
"""

_SOURCES = {"customer": ("crm_customer", "customer_id"), "staff": ("hrm_staff", "staff_id"), "store": ("hrm_store", "store_id"),
            "product": ("inv_film", "film_id")}


def _versions(dim: str, rule: str, columns: tuple[str, ...]) -> str:
    table, key = _SOURCES[dim]
    place = "" if dim == "product" else "LEFT JOIN geo g USING (address_id)"
    opens = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in columns)
    return f"""
SELECT '{dim}' AS dimension, '{rule}' AS rule, count(*) AS members, sum(n) AS versions, count(*) FILTER (n > 1) AS changed_members
FROM (SELECT {key}, count(*) FILTER (opened) AS n
      FROM (SELECT {key}, row_number() OVER w = 1 OR {opens} AS opened
            FROM (SELECT *, CAST(extracted_at AS DATE) AS day FROM {table}
                  QUALIFY row_number() OVER (PARTITION BY {key}, CAST(extracted_at AS DATE) ORDER BY extracted_at DESC) = 1) t {place}
            WINDOW w AS (PARTITION BY {key} ORDER BY day)) GROUP BY {key})"""


DIMENSION_TRACKING_IMPACT_SQL = STAR_CTES + " UNION ALL ".join(_versions(d, r, c) for d, rules in TRACKED.items() for r, c in rules.items())
