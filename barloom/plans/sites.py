"""Reports on the companies' offices and plants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.geo import UNITS_PER_MILE, haversine_distance
from barloom.operators.skew import lookup_join


def head_office_distances(sites: DataFrame) -> DataFrame:
    """Compute each site's distance to its company's head office, using the lowest ``site_id`` if there are several.

    Sites without a ticker, valid coordinates or a head office are excluded.
    """
    valid_sites = sites.filter(
        F.col("ticker").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("lon").between(-180, 180)
    )
    head_offices = (
        valid_sites.filter("is_head_office")
        .groupBy("ticker")
        .agg(
            *(
                F.min_by(name, "site_id").alias(f"head_{name}")
                for name in ("site_id", "lat", "lon")
            )
        )
    )
    distances = [
        haversine_distance("lat", "lon", "head_lat", "head_lon", unit).alias(
            f"distance_{unit}"
        )
        for unit in UNITS_PER_MILE
    ]
    return lookup_join(valid_sites, head_offices, ["ticker"], "inner").select(
        "site_id", "head_site_id", *distances
    )
