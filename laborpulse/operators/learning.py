"""Models over survey records with Spark ML: status classification and
income imputation.

Both train distributed Spark ML pipelines on the latest version of each
record.  Categorical fields go through ``StringIndexer`` with
``handleInvalid="keep"``, so NULLs and values unseen in training get their
own bucket instead of failing; numeric fields get a missing-value flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborpulse.schema import EMPLOYED_STATUSES

STATUS = "condicion_actividad"
INCOME = "ingreso_laboral"

# Fields describing the person and their job, used to predict status.
STATUS_CATEGORIES = ["area", "genero", "estado", "nivel_de_instruccion", "etnia", "sectorizacion",
                     "grupo_ocupacion", "rama_actividad", "provincia"]
STATUS_NUMBERS = ["edad", INCOME, "anio", "mes", "factor_expansion"]

# Fields used to predict income: demographics, status, industry, occupation.
INCOME_CATEGORIES = ["area", "genero", "estado", "nivel_de_instruccion", "etnia", STATUS,
                     "sectorizacion", "grupo_ocupacion", "rama_actividad", "provincia"]

# Income at or above this value is the survey's "not reported" code.
NOT_REPORTED_INCOME = 999999


def _numeric_features(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    out, names = df, []
    for c in columns:
        out = (out.withColumn(f"_{c}_missing", F.col(c).isNull().cast("double"))
               .withColumn(f"_{c}_value", F.coalesce(F.col(c).cast("double"), F.lit(0.0))))
        names += [f"_{c}_missing", f"_{c}_value"]
    return out, names


def _indexers(columns: Sequence[str]) -> list[StringIndexer]:
    """One indexer for all categorical columns: a single pass to fit."""
    return [StringIndexer(inputCols=[f"_{c}_text" for c in columns],
                          outputCols=[f"_{c}_idx" for c in columns],
                          handleInvalid="keep", stringOrderType="alphabetAsc")]


def _as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    for c in columns:
        df = df.withColumn(f"_{c}_text", F.col(c).cast("string"))
    return df


def classify_status(records: DataFrame, holdout: Column, seed: int = 17,
                    num_trees: int = 10, max_depth: int = 8, row_share: float = 1.0) -> DataFrame:
    """Predict employment status for the records where ``holdout`` is true.

    A random forest is trained on the other records, using every field but
    the status itself, the id and the delivery columns.  Returns ``id`` and
    ``predicted_status``, always one of the statuses seen in training.  Each
    tree draws ``row_share`` of the training rows, by default as many as there are.
    """
    data, numeric = _numeric_features(_as_text(records, STATUS_CATEGORIES), STATUS_NUMBERS)
    data = data.withColumn("_holdout", F.coalesce(holdout, F.lit(False)))
    # Fitting makes several passes; keep only the prepared feature columns
    # (spilling to disk as needed) instead of recomputing them each time.
    data = data.select("id", STATUS, *[f"_{c}_text" for c in STATUS_CATEGORIES], *numeric, "_holdout")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(~F.col("_holdout"))
    test = data.where(F.col("_holdout"))
    # The label index is learnt from the training rows only, so a status
    # seen only among held-out records never drops a record.
    label = StringIndexer(inputCol=STATUS, outputCol="_label", handleInvalid="skip").fit(train)
    assembler = VectorAssembler(
        inputCols=[f"_{c}_idx" for c in STATUS_CATEGORIES] + numeric, outputCol="_features",
        handleInvalid="keep")
    indexers = Pipeline(stages=_indexers(STATUS_CATEGORIES)).fit(train)
    # A split needs a bin for every category, unseen ones included.
    bins = max(32, 1 + max(len(labels) for labels in indexers.stages[0].labelsArray))
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                    numTrees=num_trees, maxDepth=max_depth, maxBins=bins,
                                    subsamplingRate=row_share, seed=seed)
    model = Pipeline(stages=[indexers, assembler, forest]).fit(label.transform(train))
    # The model is fitted; predictions re-read the rows they need.
    data.unpersist()
    scored = model.transform(test)
    decode = IndexToString(inputCol="_pred", outputCol="predicted_status", labels=list(label.labelsArray[0]))
    return decode.transform(scored).select("id", "predicted_status")


def income_is_missing(income: Column) -> Column:
    """Income counts as missing when NULL or the not-reported code."""
    return income.isNull() | (income >= NOT_REPORTED_INCOME)


def impute_income(records: DataFrame, train_filter: Column | None = None) -> DataFrame:
    """Fill missing income of employed respondents with predicted values.

    Employed records with a reported income train a linear model of
    ``log(1 + income)`` on age, age squared and one-hot categorical fields
    (education, status, industry, occupation, sex, ethnicity, area,
    marital status, province) -- the classic earnings equation.  Every
    employed record is returned with ``ingreso_imputado``: the reported
    income where there is one, else the model's prediction; ``imputed``
    says which.  ``train_filter`` restricts the training rows (to hold
    some out for checking).
    """
    employed = records.where(F.col(STATUS).isin(EMPLOYED_STATUSES))
    data = _as_text(employed, INCOME_CATEGORIES)
    data = (data.withColumn("_age", F.coalesce(F.col("edad").cast("double"), F.lit(0.0)))
            .withColumn("_age2", F.col("_age") * F.col("_age"))
            .withColumn("_age_missing", F.col("edad").isNull().cast("double"))
            .withColumn("_missing", income_is_missing(F.col(INCOME)))
            .withColumn("_target", F.log1p(F.col(INCOME).cast("double"))))
    data = data.select("id", "anio", "mes", STATUS, INCOME, *[f"_{c}_text" for c in INCOME_CATEGORIES],
                       "_age", "_age2", "_age_missing", "_missing", "_target")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(~F.col("_missing") & (F.col(INCOME) >= 0))
    if train_filter is not None:
        train = train.where(train_filter)
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in INCOME_CATEGORIES],
                            outputCols=[f"_{c}_vec" for c in INCOME_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["_age", "_age2", "_age_missing"] + [f"_{c}_vec" for c in INCOME_CATEGORIES],
        outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="_target", predictionCol="_log_pred",
                                  regParam=0.01, elasticNetParam=0.0, solver="normal")
    model = Pipeline(stages=[*_indexers(INCOME_CATEGORIES), encoder, assembler, regression]).fit(train)
    data.unpersist()
    scored = model.transform(data)
    predicted = F.greatest(F.expm1(F.col("_log_pred")), F.lit(0.0))
    return scored.select(
        "id", "anio", "mes", STATUS, INCOME,
        F.when(F.col("_missing"), predicted).otherwise(F.col(INCOME).cast("double")).alias("ingreso_imputado"),
        F.col("_missing").alias("imputed"),
        predicted.alias("ingreso_predicho"))


__all__ = ["classify_status", "impute_income", "income_is_missing"]
