"""Transit network metrics derived from archived arrival predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfeed.functions.times import seconds_between
from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.dedup import keep_last
from trackfeed.operators.graphs import shortest_paths
from trackfeed.operators.sequences import time_gap_stats
from trackfeed.schemas import STRING, build_schema
from trackfeed.storage import create_local_dataframe

_PLATFORM_KEY = ("line_name", "station_name", "platform_name")
_SNAPSHOT_KEY = ("line_name", "vehicle_id", "predicted_at")


def platform_headways(arrivals: DataFrame) -> DataFrame:
    """Compute headway statistics per platform and day from each train's latest prediction."""
    keys = ["id", *_PLATFORM_KEY]
    order_by = ["predicted_at", "expected_arrival"]
    latest_df = keep_last(
        require_not_null(arrivals, keys + order_by).select(*keys, *order_by),
        keys,
        order_by,
    )
    latest_df = latest_df.withColumn("service_date", F.to_date("expected_arrival"))
    headways = time_gap_stats(
        latest_df,
        [*_PLATFORM_KEY, "service_date"],
        "expected_arrival",
        timedelta(minutes=30),
    )
    return headways.withColumnsRenamed(
        {
            "points": "calls",
            "mean_gap": "mean_gap_seconds",
            "max_gap": "max_gap_seconds",
        }
    )


def build_station_links(arrivals: DataFrame) -> DataFrame:
    """Build directed edges between a train's consecutive stops.

    The edge cost is the lower median travel time in seconds. Both windows run on pre-aggregated
    data: one row per snapshot and station, and one row per edge and distinct travel time.
    """
    route_window = Window.partitionBy(*_SNAPSHOT_KEY).orderBy("due", "source")
    travel_seconds = F.floor(
        seconds_between("due", F.lead("due").over(route_window))
    ).cast("long")
    edge_window = Window.partitionBy("source", "target")
    return (
        _drop_incomplete(arrivals)
        .groupBy(*_SNAPSHOT_KEY, F.col("station_name").alias("source"))
        .agg(F.min("expected_arrival").alias("due"))
        .withColumns(
            {"target": F.lead("source").over(route_window), "cost": travel_seconds}
        )
        .filter("target IS NOT NULL")
        .groupBy("source", "target", "cost")
        .count()
        .withColumn("up_to_here", F.sum("count").over(edge_window.orderBy("cost")))
        .withColumn("rides", F.sum("count").over(edge_window))
        .filter("2 * up_to_here >= rides")
        .groupBy("source", "target")
        .agg(F.min("cost").alias("cost"))
    )


def travel_times(arrivals: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the shortest travel time from ``origin`` to every reachable station.

    ``origin`` defaults to the station with the most predictions.
    """
    if origin is None:
        station_counts = _drop_incomplete(arrivals).groupBy("station_name").count()
        busiest_station = station_counts.orderBy(
            F.desc("count"), "station_name"
        ).first()
        origin = busiest_station.station_name if busiest_station else None
    start_nodes = [] if origin is None else [{"node": origin}]
    paths = shortest_paths(
        build_station_links(arrivals),
        create_local_dataframe(
            arrivals.sparkSession, start_nodes, build_schema(node=STRING)
        ),
    )
    return paths.select(
        F.lit(origin).cast(STRING).alias("origin"),
        F.col("node").alias("station_name"),
        F.col("cost").alias("seconds"),
        "hops",
    )


def _drop_incomplete(arrivals: DataFrame) -> DataFrame:
    return require_not_null(
        arrivals, [*_SNAPSHOT_KEY, "station_name", "expected_arrival"]
    )
