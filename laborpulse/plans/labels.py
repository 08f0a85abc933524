"""One spelling for every category label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborpulse.operators.lookups import sized_broadcast

LABEL_COLUMNS = ("area", "genero", "estado", "nivel_de_instruccion", "etnia", "condicion_actividad", "sectorizacion", "grupo_ocupacion",
                 "rama_actividad")


def category_labels(survey: DataFrame) -> DataFrame:
    """Each text found in a category column, its standard form and its number of rows.

    Texts that differ only in surrounding spaces and letter case are spellings
    of one label.  Its standard form is the spelling without surrounding
    spaces that most rows have, or the first in code-point order of several;
    if all have such spaces, they are taken off.
    """
    texts = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in LABEL_COLUMNS))
    counts = survey.select(F.inline(texts)).where("spelling IS NOT NULL").groupBy("column_name", "spelling").agg(F.count("*").alias("records"))
    plain = F.trim("spelling")
    same = Window.partitionBy("column_name", F.lower(plain)).orderBy((plain != F.col("spelling")), F.desc("records"), plain)
    return counts.select("column_name", "spelling", F.first(plain).over(same).alias("label"), "records")


CATEGORY_LABELS_SQL = f"""
WITH spellings AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS spelling, count(*) AS records FROM survey_records WHERE {c} IS NOT NULL GROUP BY 2" for c in LABEL_COLUMNS)})
SELECT column_name, spelling, first_value(trim(spelling)) OVER (
  PARTITION BY column_name, lower(trim(spelling)) ORDER BY spelling <> trim(spelling), records DESC, trim(spelling)) AS label, records
FROM spellings
"""


def with_standard_labels(survey: DataFrame, labels: DataFrame) -> DataFrame:
    """The survey with every label in its standard form; NULLs, other columns and the number of rows stay."""
    changed = labels.where("spelling <> label")
    out = survey
    for c in LABEL_COLUMNS:
        own = sized_broadcast(changed.where(F.col("column_name") == c).select(F.col("spelling").alias("_spelling"), F.col("label").alias("_label")))
        out = out.join(own, F.col(c) == F.col("_spelling"), "left").withColumn(c, F.coalesce("_label", c)).drop("_spelling", "_label")
    return out
