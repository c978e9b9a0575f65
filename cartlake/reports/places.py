"""Customer and seller geolocation, and delivery performance by shipping distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from cartlake.functions.geo import haversine_km, is_valid_coordinate
from cartlake.operators.dedup import first_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.geometric_median import geometric_medians
from cartlake.operators.joins import lookup
from cartlake.operators.running import medians
from cartlake.plans import star
from cartlake.schemas import DELIVERED_AT, PURCHASED_AT
from cartlake.scratch import materialize
from cartlake.sources.tables import Tables, open_tables

PREFIX = "zip_code_prefix"
BAND_KM = 100
ROUTE_INPUTS = ("orders", "order_items", "customers", "sellers", "geolocation")


def address_points(tables: Tables) -> DataFrame:
    """Return the geolocation rows that have a postal prefix and valid coordinates."""
    geolocation = tables.cleaned_by("geolocation", f"geolocation_{PREFIX}")
    points = geolocation.selectExpr(
        *[f"geolocation_{name} AS {name}" for name in (PREFIX, "lat", "lng", "city")]
    )
    return drop_null_keys(points, PREFIX).where(is_valid_coordinate("lat", "lng"))


def prefix_locations(tables: Tables) -> DataFrame:
    """Compute the exact median latitude and longitude per postal prefix. Medians are robust to outliers."""
    hot_prefixes = tables.hot_keys("geolocation", f"geolocation_{PREFIX}")
    return medians(
        address_points(tables), PREFIX, ["lat", "lng"], hot_prefixes
    ).withColumnRenamed("row_count", "point_count")


def prefix_cities(points: DataFrame) -> DataFrame:
    """Return each prefix's most frequent city, or null if it has none. Ties are broken by code-point order."""
    city_counts = points.groupBy(PREFIX, "city").agg(count("city").alias("mentions"))
    return first_per_key(city_counts, PREFIX, "mentions DESC, city").drop("mentions")


def _located(tables: Tables, entity_type: str, locations: DataFrame) -> DataFrame:
    """Return each customer or seller with its state and coordinates, which are null if its prefix has no location."""
    id_column = f"{entity_type}_id"
    prefix_column = f"{entity_type}_{PREFIX}"
    entities = tables.entities(f"{entity_type}s").select(
        id_column, prefix_column, f"{entity_type}_state"
    )
    coordinates = locations.selectExpr(
        *[f"{name} AS {entity_type}_{name}" for name in (PREFIX, "lat", "lng")]
    )
    return lookup(
        entities,
        coordinates,
        prefix_column,
        spread_by=id_column,
        origin=tables.standardized(f"{entity_type}s"),
    ).drop(prefix_column)


def with_route(orders: DataFrame, shipments: DataFrame, tables: Tables) -> DataFrame:
    """Add each order's shipment columns, customer and seller states, and ``distance_km`` if both have coordinates.

    ``shipments`` has one row per order with items, and must include ``seller_id``.
    """
    locations = materialize(prefix_locations(tables))
    sellers = _located(tables, "seller", locations)
    customers = _located(tables, "customer", locations)
    seller_shipments = lookup(
        shipments,
        sellers,
        "seller_id",
        spread_by="order_id",
        origin=tables.standardized("order_items"),
    )
    order_shipments = star.join_rollups(orders, seller_shipments)
    routes = lookup(
        order_shipments,
        customers,
        "customer_id",
        spread_by="order_id",
        origin=tables.standardized("orders"),
    )
    return routes.withColumn(
        "distance_km",
        haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )


def distance_bands(orders: DataFrame) -> DataFrame:
    """Compute delivered orders, mean delivery days and late orders per 100 km band (null for unknown distances)."""
    band = expr(f"int(floor(distance_km / {BAND_KM}) * {BAND_KM}) AS band_km")
    return (
        drop_null_keys(orders, PURCHASED_AT, DELIVERED_AT)
        .groupBy(band)
        .agg(
            count("*").alias("order_count"),
            avg(star.delivery_days()).alias("mean_delivery_days"),
            count_if(star.is_late()).alias("late_orders"),
        )
    )


def place_hubs(
    orders: DataFrame, customers: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find the geometric median of each state's geocoded orders, within 0.1% of the minimum mean distance in degrees.

    Orders are pre-aggregated by customer and then by postal prefix to avoid join skew on either key.
    """
    customer_counts = (
        orders.groupBy("customer_id")
        .count()
        .join(customers.hint("merge"), "customer_id")
    )
    demand = customer_counts.groupBy(
        "customer_state", col(f"customer_{PREFIX}").alias(PREFIX)
    ).agg(F.sum("count").alias("weight"))
    points = demand.join(locations, PREFIX).selectExpr(
        "customer_state", "lng AS x", "lat AS y", "weight"
    )
    return geometric_medians(points, "customer_state").selectExpr(
        "customer_state",
        "total_weight AS order_count",
        "hub_y AS hub_lat",
        "hub_x AS hub_lng",
        "mean_distance",
    )


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one location and city per postal prefix from its noisy address points."""
    tables = open_tables(spark, data_dir)
    return prefix_locations(tables).join(
        prefix_cities(address_points(tables)).hint("merge"), PREFIX
    )


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time and late orders by the distance from an order's first seller to its customer."""
    tables = open_tables(spark, data_dir, *ROUTE_INPUTS)
    first_sellers = star.items_per_order(tables.standardized("order_items")).select(
        "order_id", "seller_id"
    )
    return distance_bands(with_route(tables.entities("orders"), first_sellers, tables))


def delivery_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hub location for each customer state that minimizes the mean distance to its orders."""
    tables = open_tables(spark, data_dir, "orders", "customers", "geolocation")
    return place_hubs(
        tables.entities("orders"),
        tables.entities("customers"),
        prefix_locations(tables),
    )
