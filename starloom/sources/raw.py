"""The raw landing layer: one Parquet table per source table.

Every row is one landed image of a source row.  ``last_update`` is when the
source row last changed and ``extracted_at`` when the sync landed it.  Keys
repeat (one row per image); the newest image per key is the current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.operators.images import latest_per_key

# Natural key of each raw table.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "geo_country": ("country_id",),
    "geo_city": ("city_id",),
    "geo_address": ("address_id",),
    "crm_customer": ("customer_id",),
    "hrm_store": ("store_id",),
    "hrm_staff": ("staff_id",),
    "inv_category": ("category_id",),
    "inv_film": ("film_id",),
    "inv_film_category": ("film_id", "category_id"),
    "inv_inventory": ("inventory_id",),
    "sales_rental": ("rental_id",),
    "sales_payment": ("payment_id",),
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All landed images of one raw table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed_path(data_dir: str, name: str) -> str:
    """The path by which a stream reads a raw table, be it one file or a folder of files.

    The braces make it a pattern, which a stream may also match with a single file.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


class RawLayer:
    """Access to a raw layer folder with memoised current-image views.

    Reusing the same DataFrame object for a table lets Spark reuse the
    exchange that reduces it to current images when several joins need it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._current: dict[str, DataFrame] = {}

    def images(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def current(self, name: str) -> DataFrame:
        """The newest image per key (largest ``extracted_at``)."""
        if name not in self._current:
            self._current[name] = latest_per_key(self.images(name), RAW_KEYS[name])
        return self._current[name]

    def current_where(self, name: str, condition: Column) -> DataFrame:
        """Newest images that meet ``condition``, a filter the scan can apply.

        Only keys with some image that meets it are reduced, so a report on a
        day reads that day's rows and their keys' images, not all history.
        """
        keys = list(RAW_KEYS[name])
        ids = self.images(name).filter(condition).select(*keys).distinct()
        return latest_per_key(self.images(name).join(ids, keys, "left_semi"), keys).filter(condition)

    def current_of(self, name: str, ids: DataFrame) -> DataFrame:
        """Newest images of the keys in ``ids`` alone."""
        keys = list(RAW_KEYS[name])
        return latest_per_key(self.images(name).join(ids.select(*keys).distinct(), keys, "left_semi"), keys)

    def table(self, name: str) -> DataFrame:
        """A non-raw table in the same folder, read as is."""
        return read_raw(self.spark, self.data_dir, name)
