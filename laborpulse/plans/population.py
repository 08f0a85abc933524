"""Weights adjusted to population projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborpulse.operators.lookups import sized_broadcast
from laborpulse.operators.versions import latest_versions
from laborpulse.operators.weighting import rake_weights


def rake_to_population(survey: DataFrame, population: DataFrame) -> DataFrame:
    """Sampling weights whose yearly totals by province and by gender match the projected population.

    Uses the latest version of each record.  Spelling variants of a gender
    count as that gender.  Records outside the projection (no such province,
    no gender) keep their weight and are no part of the totals; their
    ``margin_gap`` is NULL.  For the others it is the largest relative
    distance of a total of that year from its margin.
    """
    columns = ["id", "anio", "mes", "provincia", "genero", "factor_expansion"]
    latest = latest_versions(survey.select(*columns, "received_at")).select(*columns)
    named = latest.withColumn("gender", F.lower(F.trim("genero")))
    margins = population.select("anio", "provincia", F.lower(F.trim("genero")).alias("gender"), "population")
    known = sized_broadcast(margins.select("anio", "provincia", "gender").distinct().withColumn("known", F.lit(True)))
    named = named.join(known, ["anio", "provincia", "gender"], "left")
    targets = None
    for dimension in ("provincia", "gender"):
        part = margins.groupBy("anio", F.col(dimension).cast("string").alias("category")).agg(
            F.sum("population").alias("target")).withColumn("dimension", F.lit(dimension))
        targets = part if targets is None else targets.unionByName(part)
    raked = rake_weights(named.where("known"), "factor_expansion", ["provincia", "gender"], targets, group=["anio"], gap="margin_gap")
    outside = named.where("known IS NULL").withColumn("raked_weight", F.col("factor_expansion")).withColumn("margin_gap", F.lit(None).cast("double"))
    return raked.unionByName(outside).select(*columns, "raked_weight", "margin_gap")
