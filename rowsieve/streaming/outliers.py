"""Streaming jobs that score well filings as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import sql
from rowsieve.functions.distances import kth_distance
from rowsieve.operators.centers import (
    Centers,
    update_centers_incrementally,
    assign_clusters,
)
from rowsieve.operators.kdistance import kdistance_percentile
from rowsieve.operators.neighbors import knn_lookup
from rowsieve.operators.points import all_finite_expr, to_points
from rowsieve.operators.rows import top_outliers
from rowsieve.operators.time_windows import find_spatiotemporal_outliers
from rowsieve.plans.point_index import PointIndex
from rowsieve.plans.shaping import create_small_df
from rowsieve.plans.storage import materialize, materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.datasets import MEASURE_COLUMNS
from rowsieve.sources.outputs import Outputs
from rowsieve.sources.tables import read_stream
from rowsieve.streaming.runner import stream_to_table

MICROS_PER_HOUR = 3_600_000_000
# The stored filing timestamp in epoch microseconds, independent of the session time zone.
_FILED_MICROS = (
    "bigint(CAST(filed_at - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6)) * 1000000)"
)


def stream_kdistance_alerts(
    spark: SparkSession,
    source: str,
    *,
    k: int = 5,
    percent: int = 95,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append to ``alerts`` each filing whose k-distance to the registered wells exceeds the threshold.

    The threshold is the ``percent``-th percentile of the wells' own k-distances, saved as ``threshold`` on the first
    run. Incomplete filings are quarantined in ``set_aside``.
    """
    outputs = Outputs(spark, output)
    well_index = PointIndex(datasets.read_well_points(spark, source))
    outputs.pin(k=k, percent=percent)
    threshold = sql.double(
        outputs.saved("threshold", lambda: kdistance_percentile(well_index, k, percent))
    )
    alerts_table = outputs.append_table(
        "alerts", "well_id bigint, kdist double, threshold double"
    )
    quarantine_table = outputs.append_table("set_aside", datasets.NEW_WELLS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        filings_df = materialize(batch_df)
        quarantine_table.write(
            filings_df.where(f"NOT {all_finite_expr(MEASURE_COLUMNS)}"),
            version=batch_id,
        )
        neighbors_df = knn_lookup(
            to_points(filings_df, "well_id", MEASURE_COLUMNS), well_index, k
        )
        scores_df = neighbors_df.selectExpr(
            "id AS well_id", f"{kth_distance(k)} AS kdist", f"{threshold} AS threshold"
        )
        alerts_table.write(scores_df.where("kdist > threshold"), version=batch_id)

    return stream_to_table(
        _read_filings_stream(spark, source, files_per_batch).dropDuplicates(
            ["well_id"]
        ),
        outputs,
        alerts_table,
        process_batch,
    )


def stream_weekly_center_outliers(
    spark: SparkSession,
    source: str,
    *,
    n: int = 20,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain in ``rankings`` each week's top ``n`` filings by distance to the nearest analyst-defined center.

    The rankings are the only state: a duplicate filing is either already ranked or misses the top ``n`` again.
    """
    outputs = Outputs(spark, output)
    outputs.pin(n=n)
    schema = "week_start date, outlier_rank int, well_id bigint, center_id bigint, dist double"
    rankings_table = outputs.keyed_table(
        "rankings", ["week_start", "outlier_rank"], schema
    )
    filings_df = _read_filings_stream(spark, source, files_per_batch).where(
        "filed_at IS NOT NULL"
    )
    points_df = to_points(
        filings_df,
        "well_id",
        MEASURE_COLUMNS,
        "date_sub(date(filed_at), weekday(date(filed_at))) AS week_start",
    )
    scored_df = assign_clusters(points_df, datasets.well_centers(spark, source)).select(
        "week_start", "id", "cluster", "dist"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df)
        existing_df = rankings_table.read().join(
            incoming_df.select("week_start").distinct(), "week_start", "left_semi"
        )
        ranked_df = top_outliers(
            incoming_df.union(existing_df.drop("outlier_rank")).distinct(),
            "dist",
            n,
            per=["week_start"],
        )
        updates_df = ranked_df.selectExpr(
            "week_start",
            "outlier_rank",
            "id AS well_id",
            "cluster AS center_id",
            "dist",
        )
        rankings_table.write(updates_df, version=batch_id)

    return stream_to_table(scored_df, outputs, rankings_table, process_batch)


def stream_window_outliers(
    spark: SparkSession,
    source: str,
    *,
    radius: float = 1000.0,
    hours: int = 168,
    min_count: int = 3,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain in ``outliers`` the filings with fewer than ``min_count`` filings within ``radius`` and ``hours``.

    Each micro-batch evaluates its own filings and re-evaluates existing outliers in the same time range, since late
    data can turn them into inliers. Only the relevant time range is read from the stored ``filings``.
    """
    outputs = Outputs(spark, output)
    window_micros = hours * MICROS_PER_HOUR
    outputs.pin(radius=radius, hours=hours, min_count=min_count)
    history_table = outputs.append_table(
        "filings", "id bigint, features array<double>, time bigint"
    )
    outliers_table = outputs.keyed_table(
        "outliers", ["id"], "id bigint, time bigint, n_near int"
    )
    filings_df = _read_filings_stream(spark, source, files_per_batch).where(
        "filed_at IS NOT NULL"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize_with_stats(
            batch_df, first="coalesce(min(time), 0)", last="coalesce(max(time), 0)"
        )
        start_time = incoming.metrics["first"] - window_micros
        end_time = incoming.metrics["last"] + window_micros
        history_table.write(incoming.rows, version=batch_id)
        existing_df = outliers_table.read().where(
            f"time BETWEEN {start_time} AND {end_time}"
        )
        candidates_df = incoming.rows.select("id", "time").union(
            existing_df.select("id", "time")
        )
        history_df = history_table.read().where(
            f"time BETWEEN {start_time - window_micros} AND {end_time + window_micros}"
        )
        flagged_df = history_df.join(
            candidates_df.selectExpr("id", "true AS in_question"), "id", "left"
        )
        outliers_df = find_spatiotemporal_outliers(
            flagged_df, radius, window_micros, min_count
        ).selectExpr("id", "int(n_near) AS n_near")
        outliers_table.write(
            candidates_df.join(outliers_df, "id", "left"),
            deleted="n_near IS NULL",
            version=batch_id,
        )

    points_df = to_points(
        filings_df, "well_id", MEASURE_COLUMNS, f"{_FILED_MICROS} AS time"
    ).dropDuplicates(["id"])
    return stream_to_table(
        points_df, outputs, outliers_table, process_batch
    ).selectExpr("id AS well_id", "n_near")


def stream_kmeans_update(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update the analyst-defined centers as filings arrive, keeping each at the running mean of its assigned wells.

    Each well is assigned once, to the nearest center on arrival. The ``centers`` table has a version per micro-batch.
    """
    outputs = Outputs(spark, output)
    initial_centers = datasets.well_centers(spark, source)
    schema = "center_id bigint, center array<double>, n_wells bigint"
    centers_table = outputs.keyed_table("centers", ["center_id"], schema)

    def load_state() -> tuple[Centers, list[int]]:
        if centers_table.last_version() < 0:
            return initial_centers, [0] * len(initial_centers.ids)
        ids, vectors, cluster_sizes = map(
            list, zip(*sorted(centers_table.read().collect()))
        )
        return Centers(ids, vectors), cluster_sizes

    def state_to_df(centers: Centers, cluster_sizes: list[int]) -> DataFrame:
        return create_small_df(
            spark, list(zip(centers.ids, centers.vectors, cluster_sizes)), schema
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        centers_table.write(
            state_to_df(*update_centers_incrementally(*load_state(), batch_df)),
            version=batch_id,
        )

    points_df = to_points(
        _read_filings_stream(spark, source, files_per_batch), "well_id", MEASURE_COLUMNS
    )
    stream_to_table(
        points_df.dropDuplicates(["id"]), outputs, centers_table, process_batch
    )
    return state_to_df(*load_state())


def _read_filings_stream(
    spark: SparkSession, source: str, files_per_batch: int | None
) -> DataFrame:
    return read_stream(
        spark, source, "new_wells", datasets.NEW_WELLS_SCHEMA, files_per_batch
    )
