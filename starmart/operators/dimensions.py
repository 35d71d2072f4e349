"""Dimensions with stable surrogate keys, loaded insert-only.

A dimension row has an integer id, a business key and attributes. A load adds
only members whose normalised key is not present yet, numbering them after the
current largest id in key order; existing rows never change.

Ids are assigned without funnelling the dimension through one task: see
``ordering.number_rows``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas as S
from starmart.functions import normalize_key, strip_text
from starmart.operators.ordering import number_rows


def assign_ids(df: DataFrame, order: list[str], id_col: str, base: DataFrame | None = None) -> DataFrame:
    """Number rows 1, 2, ... (plus ``base``) in the total order ``order``.

    ``order`` must identify a row (ties make ids arbitrary among equal rows).
    ``base`` is an optional one-row frame with a ``_base`` column: the largest id
    already taken.
    """
    numbered = number_rows(df, order, id_col)
    if base is None:
        return numbered.withColumn(id_col, F.col(id_col).cast("int"))
    return (numbered.crossJoin(F.broadcast(base.select("_base")))  # one row
            .withColumn(id_col, (F.col("_base") + F.col(id_col)).cast("int")).drop("_base"))


def first_per_key(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """Keep one row per ``key``: the first in ``order`` (rows with a null key are dropped).

    An aggregate (min of a struct led by the order columns) rather than a
    window, so each key is reduced map-side before the shuffle.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in rest])
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(packed).alias("_p"))
            .select(key, *[F.col(f"_p.{c}").alias(c) for c in rest]))


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed: its id column, stored key column, and schema."""

    name: str
    id_col: str
    key_col: str
    schema: T.StructType


COUNTRY = DimensionSpec("country", "idCountry", "iso2", S.DIM_COUNTRY)
CUSTOMER = DimensionSpec("customer", "idCustomer", "cardCode", S.DIM_CUSTOMER)
PRODUCT = DimensionSpec("product", "idProduct", "itemCode", S.DIM_PRODUCT)
SALESPERSON = DimensionSpec("salesperson", "idSalesperson", "spCode", S.DIM_SALESPERSON)
WAREHOUSE = DimensionSpec("warehouse", "idWarehouse", "whsCode", S.DIM_WAREHOUSE)
CURRENCY = DimensionSpec("currency", "idCurrency", "code", S.DIM_CURRENCY)
ALL_DIMENSIONS = [COUNTRY, CUSTOMER, CURRENCY, PRODUCT, SALESPERSON, WAREHOUSE]


def empty_dimension(spark: SparkSession, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def seeded_dimension(spark: SparkSession, spec: DimensionSpec) -> DataFrame:
    """The dimension as a reset leaves it: empty, or holding its reserved members."""
    seeds = {"currency": S.SEED_CURRENCIES, "customer": S.SEED_CUSTOMERS,
             "warehouse": S.SEED_WAREHOUSES}.get(spec.name, [])
    return spark.createDataFrame(seeds, spec.schema)


def new_members(existing: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming rows (keyed by normalised ``_key``) whose key the dimension lacks."""
    known = existing.select(normalize_key(spec.key_col).alias("_key")).where(F.col("_key").isNotNull())
    return incoming.join(known, "_key", "left_anti")


def insert_new(existing: DataFrame, incoming: DataFrame, spec: DimensionSpec,
               fixed_ids: bool = False) -> tuple[DataFrame, DataFrame]:
    """Insert-only load. Returns (dimension after the load, rows added).

    ``incoming`` carries ``_key`` (the normalised business key, unique) and the
    attribute columns of the dimension. New rows get ids after the current
    maximum in ``_key`` order, unless ``fixed_ids`` and they bring their own.
    """
    new = new_members(existing, incoming, spec)
    if fixed_ids:
        added = new.select(*spec.schema.fieldNames())
    else:
        base = existing.agg(F.coalesce(F.max(spec.id_col), F.lit(0)).alias("_base"))
        attrs = [c for c in spec.schema.fieldNames() if c != spec.id_col]
        added = assign_ids(new.select("_key", *attrs), ["_key"], spec.id_col, base)
        added = added.select(*spec.schema.fieldNames())
    added = added.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    return existing.unionByName(added), added


# ----------------------------------------------------------- member builders
def country_members(countries: DataFrame) -> DataFrame:
    """Country master -> (_key, iso2, name): key stripped and upper-cased, smallest raw code wins."""
    rows = countries.select(normalize_key("code").alias("_key"), F.col("code").alias("_raw"),
                            strip_text("name").alias("name"))
    firsts = first_per_key(rows, "_key", ["_raw"])
    return firsts.select("_key", F.col("_key").alias("iso2"), "name")


def salesperson_members(salespeople: DataFrame) -> DataFrame:
    """Salespeople master -> (_key, spCode, name): the code written as decimal text."""
    rows = salespeople.select(normalize_key(F.col("slp_code").cast("string")).alias("_key"),
                              F.col("slp_code").alias("_raw"), strip_text("slp_name").alias("name"))
    firsts = first_per_key(rows, "_key", ["_raw"])
    return firsts.select("_key", F.col("_key").alias("spCode"), "name")


def brand_names(brands: DataFrame) -> DataFrame:
    """Brand code (normalised) -> stripped display name; one row per code."""
    rows = brands.select(normalize_key("code").alias("_brand"), F.col("code").alias("_raw"),
                         strip_text("name").alias("brand_name"))
    return first_per_key(rows, "_brand", ["_raw"])


def product_candidates(products: DataFrame, brands: DataFrame, brand_source: str = "name") -> DataFrame:
    """Item master -> one row per normalised item code, with trimmed name and brand.

    brand: the brand's trimmed name; without one, the trimmed brand code; without
    a code, ''. ``brand_source='code'`` always stores the code.
    """
    rows = products.select(normalize_key("item_code").alias("_key"), F.col("item_code").alias("itemCode"),
                           strip_text("item_name").alias("name"), F.col("u_marca"))
    firsts = first_per_key(rows, "_key", ["itemCode"])
    # brands is a fixed master of a few dozen rows: a bounded broadcast.
    joined = firsts.join(F.broadcast(brand_names(brands).drop("_raw")),
                         normalize_key("u_marca") == F.col("_brand"), "left")
    code = strip_text("u_marca")
    brand = code if brand_source == "code" else F.coalesce(F.col("brand_name"), code)
    return joined.select("_key", "itemCode", "name", F.coalesce(brand, F.lit("")).alias("brand"))


def product_members(products: DataFrame, brands: DataFrame, existing: DataFrame | None = None,
                    brand_source: str = "name") -> tuple[DataFrame, DataFrame]:
    """(members, dropped): one product per exact name, the smallest key keeping it.

    Items with a null or empty name are left out. Items losing their name to
    another item (or to a product already in ``existing``) are returned in
    ``dropped`` with the key that kept the name.
    """
    cand = product_candidates(products, brands, brand_source).where(
        F.col("name").isNotNull() & (F.col("name") != ""))
    winners = first_per_key(cand.select("name", "_key"), "name", ["_key"]).withColumnRenamed("_key", "_kept")
    if existing is not None:
        taken = existing.select("name", normalize_key("itemCode").alias("_taken"))
        winners = winners.join(taken, "name", "left").select(
            "name", F.coalesce("_taken", "_kept").alias("_kept"))
    flagged = cand.join(winners, "name")
    members = flagged.where(F.col("_key") == F.col("_kept")).drop("_kept")
    dropped = flagged.where(F.col("_key") != F.col("_kept"))
    return members, dropped


def detect_country_column(zones: DataFrame, threshold: float = 0.25) -> DataFrame:
    """One row, ``column``: the zone column that can supply a country code, or null.

    A column named 'country' (any case) wins; else the first column other than
    code and name where at least ``threshold`` of the non-null stripped values
    have exactly two characters. All shares come from one aggregate pass.
    """
    for c in zones.columns:
        if c.lower() == "country":
            return zones.sparkSession.createDataFrame([(c,)], "column string")
    candidates = [c for c in zones.columns if c.lower() not in ("code", "name")]
    if not candidates:
        return zones.sparkSession.createDataFrame([(None,)], "column string")
    shares = zones.agg(*[
        F.avg(F.when(F.col(c).isNotNull(), (F.length(strip_text(F.col(c).cast("string"))) == 2).cast("double")))
        .alias(f"_s{i}") for i, c in enumerate(candidates)])
    pick = F.lit(None).cast("string")
    for i, c in reversed(list(enumerate(candidates))):
        pick = F.when(F.col(f"_s{i}") >= threshold, F.lit(c)).otherwise(pick)
    return shares.select(pick.alias("column"))


def customer_members(partners: DataFrame, zones: DataFrame, country_dim: DataFrame,
                     country_column: str | None = None) -> DataFrame:
    """Customer partners (card_type 'C') -> (_key, cardCode, name, zona, idCountry).

    Key: card_code stripped and upper-cased, the smallest raw spelling winning
    and kept as cardCode. zona: the trimmed name of the zone whose code matches
    u_zona. idCountry: the country dimension's id for the customer's country,
    or, when no customer carries a country at all, for the zone column named
    by ``country_column``.
    """
    customers = partners.where(F.col("card_type") == "C").select(
        normalize_key("card_code").alias("_key"), F.col("card_code").alias("cardCode"),
        strip_text("card_name").alias("name"), "u_zona", "country")
    firsts = first_per_key(customers, "_key", ["cardCode"])
    zone_cols = [strip_text("name").alias("zona"), F.col("code").alias("_zraw")]
    if country_column:
        zone_cols.append(normalize_key(country_column).alias("_zone_country"))
    zone_rows = zones.select(normalize_key("code").alias("_zone"), *zone_cols)
    # zones is a fixed master of a dozen rows: a bounded broadcast.
    zone_map = F.broadcast(first_per_key(zone_rows, "_zone", ["_zraw"]).drop("_zraw"))
    with_zone = firsts.join(zone_map, normalize_key("u_zona") == F.col("_zone"), "left")
    code = normalize_key("country")
    if country_column:
        # The customer's own country is used when any customer has one (decided once per table).
        any_country = firsts.agg(F.max(F.col("country").isNotNull().cast("int")).alias("_any"))
        with_zone = with_zone.crossJoin(F.broadcast(any_country))  # one row
        code = F.when(F.col("_any") == 1, code).otherwise(F.col("_zone_country"))
    countries = F.broadcast(country_dim.select(F.col("iso2").alias("_iso"), "idCountry"))
    out = with_zone.withColumn("_code", code).join(countries, F.col("_code") == F.col("_iso"), "left")
    return out.select("_key", "cardCode", "name", "zona", "idCountry")


def json_customer_member(spark: SparkSession) -> DataFrame:
    code, name, zone = S.JSON_CUSTOMER
    return spark.createDataFrame([(code, code, name, zone, None)],
                                 "_key string, cardCode string, name string, zona string, idCountry int")


def currency_members(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c, i, c, n) for i, c, n in S.SEED_CURRENCIES],
                                 "_key string, idCurrency int, code string, name string")


def warehouse_members(warehouses: DataFrame) -> DataFrame:
    rows = warehouses.select(normalize_key("whs_code").alias("_key"), F.col("whs_code").alias("whsCode"),
                             strip_text("whs_name").alias("name"))
    return first_per_key(rows, "_key", ["whsCode"])


def dimension_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(dimension, members, added): rows after a load and rows that load inserted."""
    parts = []
    for name in sorted(after):
        members = after[name].agg(F.count("*").alias("members"))
        prior = before[name].agg(F.count("*").alias("_prior"))
        parts.append(members.crossJoin(prior).select(  # one row each
            F.lit(name).alias("dimension"), F.col("members").cast("long"),
            (F.col("members") - F.col("_prior")).cast("long").alias("added")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
