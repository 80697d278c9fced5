"""Shared, lazily built views of the warehouse for the reports.

A :class:`Star` wraps a raw layer and memoises the DataFrames that many
reports need: the rental fact, each film's category, each customer's
geography and tier, and the current store and clerk rows.  Memoising the
DataFrame objects (not their data) lets Spark reuse identical exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import facts
from starloom.sources.raw import RawLayer


def film_categories(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Each film's smallest linked category id with its current name.

    A film linked to several categories gets one (the smallest id); a film
    with no link gets no row (callers left-join and keep null as a group).
    """
    first = film_category.groupBy("film_id").agg(F.min("category_id").alias("category_id"))
    return first.join(category.select("category_id", F.col("name").alias("category")), "category_id", "left")


def geography(address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Address with its city and country text (left joins: ids may dangle)."""
    return (
        address.select("address_id", "address", "address2", "district", "city_id", "postal_code", "phone")
        .join(city.select("city_id", "city", "country_id"), "city_id", "left")
        .join(country.select("country_id", "country"), "country_id", "left")
    )


class Star:
    """Lazily derived warehouse views over one raw layer."""

    def __init__(self, raw: RawLayer, rented: Column | None = None):
        """``rented`` limits the fact to rentals that meet it (see ``RawLayer.current_where``)."""
        self.raw, self.rented = raw, rented

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, rented: Column | None = None) -> Star:
        return cls(RawLayer(spark, data_dir), rented)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    @cached_property
    def fact(self) -> DataFrame:
        """The rental fact with natural ids (one row per rental)."""
        r = self.raw
        if self.rented is None:
            rentals, payments = r.current("sales_rental"), r.current("sales_payment")
        else:
            rentals = r.current_where("sales_rental", self.rented)
            payments = r.current_of("sales_payment", r.images("sales_payment").join(rentals.select("rental_id"), "rental_id", "left_semi"))
        return facts.rental_fact(rentals, payments, r.current("inv_inventory"), r.current("inv_film"))

    @cached_property
    def fact_known_store(self) -> DataFrame:
        """Fact rows whose copy is known (the marts' input)."""
        return self.fact.filter(F.col("store_id").isNotNull())

    @cached_property
    def film_category(self) -> DataFrame:
        return film_categories(self.raw.current("inv_film_category"), self.raw.current("inv_category"))

    @cached_property
    def geography(self) -> DataFrame:
        r = self.raw
        return geography(r.current("geo_address"), r.current("geo_city"), r.current("geo_country"))

    @cached_property
    def customer_geo(self) -> DataFrame:
        """Current customer image with address, city and country text."""
        c = self.raw.current("crm_customer")
        return c.join(self.geography.drop("address2"), "address_id", "left")

    @cached_property
    def tiers(self) -> DataFrame:
        from starloom.plans.tiers import tier_by_percentile

        return tier_by_percentile(self.raw.current("crm_customer"), self.raw.current("sales_payment"))

    @cached_property
    def staff(self) -> DataFrame:
        return self.raw.current("hrm_staff")

    @cached_property
    def stores(self) -> DataFrame:
        return self.raw.current("hrm_store")

    def fact_with_time(self, known_store: bool = False) -> DataFrame:
        """Fact with year, quarter, month and rental day from rental_date."""
        f = self.fact_known_store if known_store else self.fact
        d = F.col("rental_date")
        return f.withColumns({
            "year": F.year(d), "quarter": F.quarter(d), "month": F.month(d), "rental_day": F.to_date(d),
        })
