"""The nearest other place on Earth for each of many places, without comparing all pairs.

Places are points in space on a sphere of radius 1, and space is cut into cubes at several
levels, each with a quarter of the side of the one before. A place first
looks for the smallest cubes around its own that hold another place. That
bounds the distance of the nearest one, so the cubes one level up are sure
to hold it, and only the few places in those are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: The cubes of level 0 hold the whole sphere; those of the last are some 24 metres wide.
LEVELS = 11


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface between two points given in degrees."""
    lat = F.sin(F.radians(lat2 - lat1) / 2)
    lon = F.sin(F.radians(lon2 - lon1) / 2)
    chord = lat * lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon * lon
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cubes(level: Column, around: bool) -> Column:
    """The cube of a place at a level, or with ``around`` that one and the 26 that touch it."""
    axes = [F.floor((F.col(c) + 2) / 4 * F.pow(F.lit(4.0), level)) for c in ("x", "y", "z")]
    if not around:
        return F.array(F.struct(*[a.alias(n) for a, n in zip(axes, ("cx", "cy", "cz"))]))
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.array(*[F.struct(*[(a + d).alias(n) for a, d, n in zip(axes, step, ("cx", "cy", "cz"))]) for step in steps])


def nearest_places(places: DataFrame, key: str, latitude: str, longitude: str) -> DataFrame:
    """``key``, ``nearest`` (another row's key) and ``km``; of equally near rows the smallest key.

    Rows without a latitude from -90 to 90 and a longitude from -180 to 180
    are left out, and so is a row that no other one is left beside.
    """
    lat, lon = F.col(latitude), F.col(longitude)
    # One form for each place: 180 degrees west is 180 east, and a pole has every longitude.
    one_lon = F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon + 0.0)
    points = places.where(lat.between(-90, 90) & lon.between(-180, 180)).select(F.col(key).alias("key"), (lat + 0.0).alias("lat"), one_lon.alias("lon"))
    at = ["lat", "lon"]
    first = points.groupBy(at).agg(F.min("key").alias("first"))
    second = points.join(first, at).where("key > first").groupBy(at).agg(F.min("key").alias("second"))

    phi, theta = F.radians("lat"), F.radians("lon")
    spots = first.select("*", (F.cos(phi) * F.cos(theta)).alias("x"), (F.cos(phi) * F.sin(theta)).alias("y"), F.sin(phi).alias("z"))
    levels = spots.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    cube = ["level", "cx", "cy", "cz"]
    held = levels.select("*", F.inline(_cubes(F.col("level"), False))).groupBy(cube).agg(F.count(F.lit(1)).alias("n"))
    alone = second.select(*at, F.lit(True).alias("shared"))
    seekers = levels.join(alone, at, "left").where("shared is null").select("first", *at, "x", "y", "z", F.inline(_cubes(F.col("level"), True)), "level")
    near = seekers.join(held, cube).groupBy("first", *at, "x", "y", "z", "level").agg(F.sum("n").alias("n")).where("n > 1")
    near = near.groupBy("first", *at, "x", "y", "z").agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("level"))
    found = near.select(F.col("first").alias("key"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), "level", F.inline(_cubes(F.col("level"), True)))
    others = levels.select("first", *at, "level", F.inline(_cubes(F.col("level"), False)))
    measured = found.join(others, cube).where("key <> first").select(
        "key", F.struct(distance_km(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon")).alias("km"), F.col("first").alias("nearest")).alias("best"))
    apart = measured.groupBy("key").agg(F.min("best").alias("best")).select("key", "best.nearest", "best.km")
    together = points.join(first, at).join(second, at).select(
        "key", F.when(F.col("key") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest"), F.lit(0.0).alias("km"))
    return apart.unionByName(together).withColumnRenamed("key", key)
