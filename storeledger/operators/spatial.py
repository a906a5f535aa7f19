"""Pairs of points within a great-circle distance, without comparing every pair.

Points are placed on the unit sphere. Two points within great-circle distance ``r``
are within straight-line (chord) distance ``c = 2 sin(r / 2R)`` of each other, so
after cutting space into cubes of side ``c`` they lie in the same or neighbouring
cubes. Each point probes its 27 neighbouring cubes through an equi-join on the cube
key; the exact distance is tested after the join. There are no poles or date-line
special cases, and no pair is compared unless the two points are close.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.sin(dlat / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlon / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def pairs_within(points: DataFrame, key: str, lat: str, lon: str, radius_km: float,
                 same: str | None = None, reach: str | None = None) -> DataFrame:
    """``(key_a, key_b, distance_km)`` for every pair of points within ``radius_km``,
    each pair once with ``key_a < key_b``. Points without coordinates are skipped.

    With ``same``, only points that agree in that column are paired, and it is returned too.
    With ``reach``, a column of distances of at most ``radius_km``, a pair may be as far apart
    as the larger reach of the two.
    """
    side = max(2 * math.sin(min(math.pi, radius_km / EARTH_RADIUS_KM) / 2), 1e-9)
    la, lo = F.radians(F.col("lat")), F.radians(F.col("lon"))
    unit = {"x": F.cos(la) * F.cos(lo), "y": F.cos(la) * F.sin(lo), "z": F.sin(la)}
    located = (points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col(key).isNotNull())
               .select(F.col(key).alias("k"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                       (F.col(same) if same else F.lit(0)).alias("same"),
                       (F.col(reach) if reach else F.lit(radius_km)).alias("reach"))
               .withColumns({f"c{a}": F.floor(e / F.lit(side)).cast("long") for a, e in unit.items()}))
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    probe = (located
             .withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
             .withColumn("dz", F.explode(offsets))
             .select(F.col("k").alias("key_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), "same",
                     F.col("reach").alias("reach_a"), (F.col("cx") + F.col("dx")).alias("cx"),
                     (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cz") + F.col("dz")).alias("cz")))
    build = located.select(F.col("k").alias("key_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "same",
                           F.col("reach").alias("reach_b"), "cx", "cy", "cz")
    distance = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    return (probe.join(build, ["same", "cx", "cy", "cz"])
            .filter(F.col("key_a") < F.col("key_b"))
            .withColumn("distance_km", distance)
            .filter(F.col("distance_km") <= F.greatest("reach_a", "reach_b"))
            .select(*([F.col("same").alias(same)] if same else []), "key_a", "key_b", "distance_km"))
