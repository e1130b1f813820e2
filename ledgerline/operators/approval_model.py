"""Loan approval model: logistic regression over one-hot applicant attributes (Spark ML).

Each of the eight attributes is a category compared exactly, a missing value
being a category of its own. Training and scoring run as Spark ML stages,
so both are distributed; the fitted pipeline is saved and reloaded for
scoring later applications.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .picking import pick_one
from .reports import LOAN_ATTRIBUTES

MISSING = "\u0000missing"  # category of a null attribute; cannot collide with real text


def _features(loans: DataFrame) -> DataFrame:
    return loans.select(
        "Application_ID", "Application_Status",
        *[F.coalesce(F.col(a).cast("string"), F.lit(MISSING)).alias(f"f_{a}") for a in LOAN_ATTRIBUTES])


def fit_approval_model(loans: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on rows whose Application_Status is exactly 'Y' or 'N'."""
    labelled = (_features(loans).where(F.col("Application_Status").isin("Y", "N"))
                .withColumn("label", (F.col("Application_Status") == "Y").cast("double")))
    cats = [f"f_{a}" for a in LOAN_ATTRIBUTES]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"i_{c}" for c in cats],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"i_{c}" for c in cats], outputCols=[f"o_{c}" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"o_{c}" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=reg_param, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(labelled)


def score_applications(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """One row per distinct Application_ID with PROB_APPROVED and PREDICTED ('Y' from 0.5)."""
    attrs = ["Application_Status", *LOAN_ATTRIBUTES]
    one_each = pick_one(loans, ["Application_ID"], attrs, attrs)
    scored = model.transform(_features(one_each))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "Application_ID", prob.alias("PROB_APPROVED"),
        F.when(prob >= 0.5, F.lit("Y")).otherwise(F.lit("N")).alias("PREDICTED"))


def load_approval_model(path: str) -> PipelineModel:
    """A fitted approval model saved by ``model.write().save(path)``, for scoring new applications."""
    return PipelineModel.load(path)
