"""Which assemblies arrive in the new system with all their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.graph import materialize, shortest_reach
from stammwerk.plans.imports import bom_load
from stammwerk.session import work_dir
from stammwerk.sources.sinks import write_bundle


def completeness(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge the bills of materials of all products, given their lines with the reason that sets a line aside.

    Returns the assemblies with the gaps on all levels, and each missing component with
    the number of assemblies that it leaves incomplete. Only what lies above an
    incomplete assembly is walked, so complete ones cost nothing but their count.
    """
    own = lines.where("reason is null or reason <> 'Vater fehlt'").withColumnRenamed("Stueckliste", "Artikelnummer")
    assemblies = materialize(
        own.groupBy("Mandant", "Artikelnummer").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("missing_lines")
        )
    )
    gaps = assemblies.where("missing_lines > 0").select("Mandant", F.col("Artikelnummer").alias("node"))
    uses = lines.where("reason is null").select("Mandant", F.col("component").alias("src"), F.col("Stueckliste").alias("dst"))
    above = materialize(shortest_reach(uses, ["Mandant"], gaps).select("Mandant", "start", "node"))
    below = above.groupBy("Mandant", F.col("node").alias("Artikelnummer")).agg(F.count(F.lit(1)).alias("incomplete_below"))
    judged = assemblies.join(below, ["Mandant", "Artikelnummer"], "left").fillna(0, ["incomplete_below"])
    judged = judged.withColumn("complete", F.expr("missing_lines = 0 and incomplete_below = 0"))

    missing = own.where("reason is not null").select("Mandant", "Element", F.col("Artikelnummer").alias("start")).distinct()
    held_back = above.unionByName(gaps.select("Mandant", F.col("node").alias("start"), "node"))
    missing = missing.join(held_back, ["Mandant", "start"]).select("Mandant", "Element", "node").distinct()
    missing = missing.groupBy("Mandant", "Element").agg(F.count(F.lit(1)).alias("assemblies"))
    return judged, missing.orderBy(F.desc("assemblies"), "Mandant", "Element")


def assembly_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tell which assemblies arrive complete on all levels, and write which missing components hold back the most."""
    judged, missing = completeness(bom_load(spark, source_dir))
    out = work_dir(spark, "import/completeness")
    return spark.read.parquet(write_bundle({"assemblies": judged, "missing_components": missing}, out)[0])
