"""Jobs that mine all windows for motifs, outliers and typical shapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartrhyme.defaults import RT_SIZE
from chartrhyme.models.clusters import ShapeClusters
from chartrhyme.models.components import WindowComponents
from chartrhyme.operators import motifs
from chartrhyme.operators.frequent import frequent_shapes
from chartrhyme.plans import inputs
from chartrhyme.sources.scratch import materialize


def self_similarity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each window's nearest neighbour within the same series."""
    neighbours = motifs.nearest_neighbours(inputs.minute_series(spark, data_dir))
    matched = neighbours.filter(col("similarity").isNotNull())
    return matched.select("symb", "start_idx", "start_ts", "match_idx", "similarity")


def motifs_and_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top motif (most closely repeated window) and top outlier."""
    return motifs.motifs_and_outliers(inputs.minute_series(spark, data_dir))


def match_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each window's chain of best earlier matches to the pattern's first occurrence."""
    return motifs.match_chains(inputs.minute_series(spark, data_dir))


def approx_frequent_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent discretised chart shapes and the number of symbols with each."""
    return frequent_shapes(inputs.minute_series(spark, data_dir))


def shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of eight chart shape clusters, and assign each window to a cluster."""
    blocks = materialize(
        inputs.minute_series(spark, data_dir).window_blocks(RT_SIZE).drop("ts")
    )
    model = ShapeClusters.fit(blocks)
    model.save(spark, f"{inputs.output_folder(spark, output_dir)}/shape_clusters")
    return model.assign(blocks)


def window_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the top four principal components of the window shapes."""
    model = WindowComponents.fit(
        inputs.minute_series(spark, data_dir).window_blocks(RT_SIZE)
    )
    model.save(spark, f"{inputs.output_folder(spark, output_dir)}/window_components")
    return model.describe(spark)
