"""Enrolment likelihood: the chance that an open application ends registered 'EN'.

Decided applications (registration code 'EN' or 'WD' once trimmed and
upper-cased) train a logistic regression in Spark ML; open ones (any other
code, null included) are scored.  Features describe the application (level,
faculty, latest decision, status, campus flag, domicile, programme flags,
application month, days to decision) and its agent (which system names one).
The fee ledger is left out: charges follow enrolment, so they would give the
outcome away and open applications have none.  Numbers are scaled to about
[0, 1] and the model is fitted without re-standardising, so rare categories
are not favoured by the penalty.  Category indexes are learned from the
training rows, with unseen values kept in an extra bucket; fitting and
scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.functions.programmes import agent_source, pre_sessional_flag, recode_level
from admitledger.functions.programmes import summer_school_flag
from admitledger.functions.text import strip_ws
from admitledger.operators.relational import dedupe_agents, join_agents
from admitledger.session import materialize, run_folder
from admitledger.sources.extracts import read_table

CATEGORICAL = ("f_level", "f_faculty", "f_decision", "f_status", "f_campus", "f_domicile",
               "f_pre_sessional", "f_summer", "f_agent_source")
NUMERIC = ("f_month", "f_days_to_decision", "f_no_decision_time")


def _norm(c: str):
    return F.coalesce(F.upper(strip_ws(c)), F.lit("<none>"))


def application_features(apps: DataFrame, agents: DataFrame) -> DataFrame:
    """One feature row per application line, with its label when decided."""
    joined = join_agents(apps, dedupe_agents(agents))
    code = F.upper(strip_ws("registration_code"))
    days = F.datediff(F.col("decision_date"), F.col("application_date"))
    return joined.select(
        "source_file", "source_row", "id", "registration_code",
        F.when(code == "EN", F.lit(1.0)).when(code == "WD", F.lit(0.0)).alias("label"),
        recode_level(F.upper(strip_ws("levl_code"))).alias("_lvl"),
        _norm("faculty_name").alias("f_faculty"), _norm("latest_decision").alias("f_decision"),
        _norm("ests_code").alias("f_status"), _norm("oncampus").alias("f_campus"),
        _norm("domicile_desc").alias("f_domicile"),
        pre_sessional_flag("program").alias("f_pre_sessional"),
        summer_school_flag("program").alias("f_summer"),
        F.coalesce(agent_source("agency_code", "agent_code_agency_assisting_application"),
                   F.lit("none")).alias("f_agent_source"),
        (F.coalesce(F.month("application_date"), F.lit(0)) / 12.0).alias("f_month"),
        F.coalesce(F.signum(days) * F.log1p(F.abs(days)) / 6.0, F.lit(0.0)).alias("f_days_to_decision"),
        days.isNull().cast("double").alias("f_no_decision_time"),
    ).withColumn("f_level", F.coalesce(F.col("_lvl"), F.lit("<none>"))).drop("_lvl")


def likelihood_pipeline(reg_param: float = 0.1) -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, tol=1e-4,
                               regParam=reg_param, standardization=False)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_likelihood(features: DataFrame) -> PipelineModel:
    """Fit on the decided rows; the model is saved to the work folder and loaded back.

    The loaded model carries no training summary, whose reference to the
    session would otherwise travel with the scoring tasks.
    """
    fitted = likelihood_pipeline().fit(features.where(F.col("label").isNotNull()))
    path = run_folder(features.sparkSession, "likelihood_model")
    fitted.write().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("source_file", "source_row", "id", "registration_code",
                         vector_to_array("probability")[1].alias("enrol_probability"))


def enrolment_likelihood(apps: DataFrame, agents: DataFrame) -> DataFrame:
    """Probability of ending 'EN' for every open application, learned from decided ones."""
    # the joins behind the features run once; fitting makes several passes
    features = materialize(application_features(apps, agents), "likelihood_features")
    model = fit_likelihood(features)
    return score(model, features.where(F.col("label").isNull()))


def enrolment_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrolment_likelihood(read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "agent_links"))
