import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.scd import ScdSpec, scd_versions
from starloom.plans import dimensions as D
from starloom.plans import restage as R
from starloom.plans import restage_sql as sql
from starloom.plans.star import geography
from starloom.sources.raw import RawLayer
from tests.conftest import compare_with_sql, duck_for

OLD, NEW = "2024-06-01 00:00:00", "2025-06-01 00:00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_members_match_sql(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = R.run_dimension_members_to_restage(spark, path).withColumn("changed_tables", F.array_join("changed_tables", ","))
    assert compare_with_sql(got, duck_for(path), sql.DIMENSION_MEMBERS_TO_RESTAGE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_sql(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert len(compare_with_sql(R.run_dimension_tracking_impact(spark, path), duck_for(path), sql.DIMENSION_TRACKING_IMPACT_SQL)) == 12


class MadeUpLayer(RawLayer):
    """Two members of each dimension with everything they depend on; ``changed`` names (table, id) landed lately."""

    ROWS = {
        "geo_country": ("country_id", [(1,), (2,)]), "geo_city": ("city_id, country_id", [(1, 1), (2, 2)]),
        "geo_address": ("address_id, city_id", [(1, 1), (2, 2)]),
        "crm_customer": ("customer_id, address_id", [(1, 1), (2, 2)]), "hrm_staff": ("staff_id, address_id", [(1, 1), (2, 2)]),
        "hrm_store": ("store_id, address_id, manager_staff_id", [(1, 1, 1), (2, 2, 2)]), "inv_film": ("film_id", [(1,), (2,)]),
        "inv_category": ("category_id", [(1,), (2,)]), "inv_film_category": ("film_id, category_id", [(1, 1), (2, 2)]),
        "inv_inventory": ("inventory_id, film_id", [(1, 1), (2, 2)]),
    }

    def __init__(self, spark, changed):
        super().__init__(spark, "")
        self.changed = changed

    def images(self, name):
        names, rows = self.ROWS[name]
        schema = ", ".join(f"{c} long" for c in names.split(", ")) + ", landed string"
        rows = [(*r, NEW if (name, r[0]) == self.changed else OLD) for r in rows]
        return self.spark.createDataFrame(rows, schema).withColumn("extracted_at", F.col("landed").cast("timestamp_ntz")).drop("landed")


@pytest.mark.parametrize("table,dimensions", [
    ("geo_country", ["customer", "staff", "store"]), ("geo_city", ["customer", "staff", "store"]), ("geo_address", ["customer", "staff", "store"]),
    ("crm_customer", ["customer"]), ("hrm_staff", ["staff", "store"]), ("hrm_store", ["store"]), ("inv_film", ["product"]), ("inv_category", ["product"]),
    ("inv_film_category", ["product"]), ("inv_inventory", ["product"])])
def test_a_change_reaches_exactly_its_members(spark, table, dimensions):
    since = {t: "2025-01-01 00:00:00" for t in R.STAGED_TABLES}
    got = R.members_to_restage(MadeUpLayer(spark, (table, 2)), since).collect()
    assert sorted(map(tuple, got)) == [(f"dim_{d}", 2, [table]) for d in dimensions]


def test_each_rule_equals_a_load_of_its_own(spark, small_dir):
    raw = RawLayer(spark, small_dir)
    staged = D.stage_customers(raw.images("crm_customer"), geography(raw.current("geo_address"), raw.current("geo_city"), raw.current("geo_country")))
    rules = R.TRACKED["customer"]
    got = {r.rule: (r.members, r.versions, r.changed_members) for r in R.versions_by_rule(staged, "customer_id", rules).collect()}
    for rule, columns in rules.items():
        counts = [r["count"] for r in scd_versions(staged, ScdSpec("customer_id", "customer_key", columns)).groupBy("customer_id").count().collect()]
        assert got[rule] == (len(counts), sum(counts), sum(n > 1 for n in counts))
