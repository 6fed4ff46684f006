"""A persisted inverted index from IP addresses to the routes that pass through them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.operators.joins import find_hot_keys, skew_join
from routehealth.operators.routes import explode_route_members
from routehealth.sinks.tables import Table
from routehealth.sinks.together import run_concurrently

# Lookups of up to this many addresses use an IN filter, so the scan can skip most of the index.
MAX_FILTERED_ADDRESSES = 256


class RouteIndex:
    """An index of the hops of parsed, deduplicated ``routes``, built once per ``location``.

    Hops before ``from_level`` are excluded.
    """

    def __init__(self, routes: DataFrame, location: str, from_level: int = 1):
        spark = routes.sparkSession
        self._members = Table(spark, f"{location}/members")
        self._routes = Table(spark, f"{location}/routes")
        self._hubs = Table(spark, f"{location}/hubs", "ip string, _shards long")
        members = explode_route_members(routes, from_level).select(
            "ip", "route_id", "level"
        )
        clustered_members = members.hint("rebalance", "ip").sortWithinPartitions("ip")
        run_concurrently(
            spark,
            lambda: self._members.create(clustered_members),
            lambda: self._routes.create(routes.select("route_id", "topology")),
        )

    def through(self, devices: DataFrame) -> DataFrame:
        """Return ``ip``, ``level`` and ``topology`` for each route through one of ``devices``.

        The index is not scanned if ``devices`` is empty.
        """
        return skew_join(self._members_among(devices), self._routes.read(), "route_id")

    def hubs(self) -> DataFrame:
        """Return the hot addresses from ``find_hot_keys``, computed and saved on the first call."""
        if not self._hubs.exists():
            self._hubs.create(find_hot_keys(self._members.read(), ["ip"]))
        return self._hubs.read()

    def touched_by(self, devices: DataFrame) -> DataFrame:
        """Return the ``topology`` of each distinct route through any of ``devices``."""
        route_ids = self._members_among(devices).select("route_id").distinct()
        return self._routes.read().join(route_ids, "route_id").select("topology")

    def _members_among(self, devices: DataFrame) -> DataFrame:
        addresses = devices.select("ip").distinct()
        collected_ips = [row.ip for row in addresses.take(MAX_FILTERED_ADDRESSES + 1)]
        if len(collected_ips) <= MAX_FILTERED_ADDRESSES:
            return self._members.read().filter(F.col("ip").isin(collected_ips))
        return skew_join(self._members.read(), addresses, "ip", "left_semi")
