"""The graph behind the similar engines report: edges, path lengths and sensitivity to tolerance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from forecourt.operators.chains import with_component, with_hops
from forecourt.operators.joins import skew_safe_join
from forecourt.operators.model_groups import most_powerful_model
from forecourt.operators.neighbourhoods import (
    find_cheapest_neighbours,
    sum_over_neighbours,
)
from forecourt.operators.tolerance import ToleranceSpec, either_pairs
from forecourt.plans.engines.groups import model_profiles
from forecourt.sources.workspace import checkpoint

MAX_ALTERNATIVES = 3
SWEEP_PERCENTS = (2, 5, 10, 15, 20)


def similar_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar model pairs in both directions, flagging which choices of base match."""
    spec = ToleranceSpec()
    models = model_profiles(spark, data_dir).select("model_name", *spec.features)
    src, dst = col("base"), col("other")
    from_src = spec.holds(src, dst)
    from_dst = spec.holds(dst, src)
    from_first = when(src["model_name"] < dst["model_name"], from_src).otherwise(
        from_dst
    )
    return either_pairs(models, "model_name", spec).select(
        src["model_name"].alias("src"),
        dst["model_name"].alias("dst"),
        from_src.alias("from_src"),
        from_dst.alias("from_dst"),
        from_first.alias("from_first"),
    )


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model, return the three cheapest similar models with a lower mean price."""
    spec = ToleranceSpec()
    engine_cols = list(spec.features)
    alternative_cols = ["alternative_price", "alternative"]
    models = model_profiles(spark, data_dir).select(
        *engine_cols, "avg_price", "model_name"
    )
    query_engines = models.select(engine_cols).distinct()
    candidates = models.toDF(*engine_cols, *alternative_cols)
    return (
        skew_safe_join(
            models,
            find_cheapest_neighbours(
                query_engines, candidates, spec, *alternative_cols, MAX_ALTERNATIVES
            ),
            engine_cols,
        )
        .withColumnRenamed("rank", "alternative_rank")
        .where(col("alternative_price") < col("avg_price"))
        .select(
            "model_name",
            "alternative_rank",
            "alternative",
            "avg_price",
            "alternative_price",
        )
    )


def similarity_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edge counts and component sizes at five tolerances, to help choose one."""
    percent_col = "tolerance_percent"
    percents = explode(lit(list(SWEEP_PERCENTS))).alias(percent_col)
    spec = ToleranceSpec(
        tolerance=col(percent_col) / 100, scope=(percent_col,), either_way=True
    )
    join_keys = spec.position
    models = model_profiles(spark, data_dir).select(percents, *spec.features)
    engines = checkpoint(models.groupBy(join_keys).count())
    # Each model's neighbour count includes itself, and each edge is counted from both endpoints.
    neighbour_counts = sum_over_neighbours(
        engines.select(join_keys), engines, spec, ["count"]
    )
    edge_counts = (
        skew_safe_join(models, neighbour_counts, join_keys)
        .groupBy(percent_col)
        .agg(expr("sum(count - 1) div 2").alias("pair_count"))
    )
    component_stats = (
        with_component(models.where(spec.is_comparable()), spec)
        .groupBy(percent_col, "component")
        .count()
        .where(col("count") > 1)
        .groupBy(percent_col)
        .agg(
            F.sum("count").alias("linked_models"),
            count("*").alias("group_count"),
            F.max("count").alias("largest_group"),
        )
    )
    tolerances = spark.range(1, numPartitions=1).select(percents)
    return (
        tolerances.join(edge_counts, percent_col, "left")
        .join(component_stats, percent_col, "left")
        .fillna(0)
    )


def similarity_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-isolated model's minimum hops from its component's most powerful model."""
    spec = ToleranceSpec()
    models = model_profiles(spark, data_dir).select("model_name", *spec.features)
    members = checkpoint(with_component(models, spec))
    roots = (
        members.groupBy("component")
        .agg(most_powerful_model().alias("top_power_model"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    is_root = col("model_name") == col("top_power_model")
    distances = with_hops(skew_safe_join(members, roots, ["component"]), is_root, spec)
    return distances.select("model_name", "top_power_model", "hops")
