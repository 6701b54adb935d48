"""Jobs that cluster rows with DBSCAN and treat noise points as outliers.

Jobs that accept ``id_column`` and ``measures`` work on any numeric table.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.errors import InputError, RowsieveError
from rowsieve.functions import cells, sql
from rowsieve.operators import dbscan
from rowsieve.operators.column_types import with_inferred_types
from rowsieve.operators.dbscan import DensityClusters
from rowsieve.operators.file_density import find_measure_columns, cluster_lines
from rowsieve.operators.points import all_finite_expr, to_points
from rowsieve.operators.rows import preview, get_string_columns
from rowsieve.plans.shaping import aggregate, repartition_if_small
from rowsieve.plans.storage import materialize_with_stats
from rowsieve.sources import datasets
from rowsieve.sources.datasets import MEASURE_COLUMNS
from rowsieve.sources.filesystem import Location
from rowsieve.sources.outputs import Outputs

STATUSES = ("clean", "incomplete", "outlier")


def dbscan_outliers(
    spark: SparkSession,
    source: str,
    *,
    eps: float = 1000.0,
    min_samples: int = 3,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
    output: str | None = None,
) -> DataFrame:
    """Return the rows of a numeric table (the wells by default) that DBSCAN labels as noise.

    If ``measures`` is empty, all columns except the id are used. Rows with a non-finite measure are quarantined in
    ``set_aside``. The ``report`` contains the first five input rows and the noise row count.
    """
    outputs = Outputs(spark, output)
    df, measures = datasets.read_numeric_table(
        spark, source, id_column, measures, output
    )
    df = with_inferred_types(df) if get_string_columns(df) else df
    outputs.write_table("set_aside", df.where(f"NOT {all_finite_expr(measures)}"))
    noise = materialize_with_stats(
        dbscan.find_noise_points(
            to_points(repartition_if_small(df, id_column), id_column, measures),
            eps,
            min_samples,
        )
    )
    outputs.report(
        first_rows=[row.asDict() for row in preview(df, id_column).collect()],
        n_noise=noise.n_rows,
    )
    return df.join(noise.rows.toDF(id_column), id_column, "left_semi")


def dbscan_labels(
    spark: SparkSession,
    source: str,
    *,
    eps: float = 1000.0,
    min_samples: int = 3,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Label each well with its DBSCAN cluster, its role (core, border or noise) and its neighbour count."""
    labels = dbscan.dbscan(
        datasets.numeric_points(spark, source, id_column, measures), eps, min_samples
    )
    return labels.select(labels.id.alias(id_column), "role", "cluster", "n_near")


def density_labels_for_any_file(
    spark: SparkSession,
    source: str,
    *,
    eps: float = 1000.0,
    min_samples: int = 3,
    id_column: str | None = None,
    measures: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Assign DBSCAN labels to the rows of every portal file, or of a single table, without a declared schema.

    If ``measures`` is empty, uses each file's columns that contain no text and are at most 10% missing. Writes
    ``labels``, ``files`` (measures and noise row count per file) and ``skipped_files`` (with the skip reason).
    """
    (lines, headers), outputs = datasets.read_lines_and_headers(
        spark, source, id_column, output
    ), Outputs(spark, output)
    if (
        measures
        and headers.where(
            f"size(array_except({sql.string_array(measures)}, column_names)) = 0"
        ).isEmpty()
    ):
        raise InputError(f"no file in {source} has the columns {', '.join(measures)}")
    file_measures = find_measure_columns(lines, headers, measures)
    labels = outputs.write_table(
        "labels", cluster_lines(lines, file_measures, eps, min_samples)
    )
    counts = aggregate(
        labels, ["file_id"], n_rows="count(*)", n_noise="count_if(role = 'noise')"
    )
    outputs.write_table(
        "files",
        file_measures.rows.select("file_id", "measures").join(counts, "file_id"),
    )
    outputs.write_table(
        "skipped_files", file_measures.rows.select("file_id", "skip_reason").dropna()
    )
    return labels


def approx_dbscan_labels(
    spark: SparkSession,
    source: str,
    *,
    eps: float = 1000.0,
    min_samples: int = 3,
    slack: float = 0.1,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Cluster the wells with approximate DBSCAN, using ``slack`` as the tolerance on ``eps``.

    Intended for tables that are too dense to compare all neighbouring pairs.
    """
    points = datasets.numeric_points(spark, source, id_column, measures)
    return dbscan.approx_dbscan(points, eps, min_samples, slack).toDF(
        id_column, "cluster"
    )


def dbscan_cluster_summary(
    spark: SparkSession,
    source: str,
    *,
    eps: float = 1000.0,
    min_samples: int = 3,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Summarize each DBSCAN cluster so that small, isolated clusters can be reviewed as groups of outliers."""
    df, measures = datasets.read_numeric_table(spark, source, id_column, measures)
    clusters = DensityClusters(
        to_points(repartition_if_small(df, id_column), id_column, measures),
        eps,
        min_samples,
    )
    return dbscan.summarize_clusters(clusters.labelled_points(), len(measures))


def dbscan_eps_sweep(
    spark: SparkSession,
    source: str,
    *,
    radii: Sequence[int] = (250, 500, 1000, 2000),
    min_samples: int = 3,
    id_column: str = "well_id",
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Report how DBSCAN noise and clusters change across the ``eps`` values in ``radii``."""
    sweep = dbscan.eps_sweep(
        datasets.numeric_points(spark, source, id_column, measures), radii, min_samples
    )
    return sweep.withColumn("eps", F.expr("int(eps)"))


def dbscan_label_new_rows(
    spark: SparkSession, source: str, *, eps: float = 1000.0, min_samples: int = 3
) -> DataFrame:
    """Assign newly filed wells to the DBSCAN clusters of existing wells, or label them noise, without reclustering."""
    clusters = DensityClusters(
        datasets.read_well_points(spark, source), eps, min_samples
    )
    return clusters.place(datasets.read_filing_points(spark, source)).withColumnRenamed(
        "id", "well_id"
    )


def publish_clean_split(
    spark: SparkSession,
    source: str,
    *,
    eps: float = 1000.0,
    min_samples: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Split the wells into clean, incomplete and outlier rows, and publish the result as ``split``.

    Each version contains ``rows``, partitioned by status, and ``counts.json``. It replaces the previous version only
    after the row count read back from it matches the input row count.
    """
    wells = datasets.read_wells(spark, source)
    noise = dbscan.find_noise_points(
        datasets.read_well_points(spark, source), eps, min_samples
    )
    bad_measures = cells.matching_column_names(
        MEASURE_COLUMNS, lambda value: f"NOT {cells.is_finite(value)}"
    )
    status = f"CASE WHEN NOT {all_finite_expr(MEASURE_COLUMNS)} THEN 'incomplete' WHEN is_noise THEN 'outlier' ELSE 'clean' END"
    flagged_df = wells.join(
        noise.selectExpr("id AS well_id", "true AS is_noise"), "well_id", "left"
    )
    split_df = flagged_df.selectExpr(
        *wells.columns, f"{bad_measures} AS bad_measures", f"{status} AS status"
    )
    with Outputs(spark, output).folder("split").publish() as path:
        split_df.write.partitionBy("status").parquet(f"{path}/rows")
        written_df = spark.read.schema(split_df.schema).parquet(f"{path}/rows")
        counts = dict.fromkeys(STATUSES, 0) | dict(
            written_df.groupBy("status").count().collect()
        )
        if sum(counts.values()) != (n_input := wells.count()):
            raise RowsieveError(
                f"the split holds {sum(counts.values())} rows, but the input has {n_input}"
            )
        Location(spark, f"{path}/counts.json").write_text(json.dumps(counts))
    return written_df.select("well_id", "status", "bad_measures")
