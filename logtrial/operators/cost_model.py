"""A run-time model: predict a configuration's mean cost from its settings.

Each configuration becomes one feature row: integer and real settings as
numbers (the memory value without its 'G'), categorical settings as one 0/1
feature for each level of their domain; a setting that is unset or outside its
domain's levels takes the domain default.
Run times differ mostly between experiments (different jobs and inputs), so
the label is a configuration's mean successful training cost relative to its
experiment's mean, and a prediction is scaled back by that mean.  Training
and scoring are Spark ML jobs, so they scale with the number of
configurations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrial.operators.race import CFG, EXP
from logtrial.operators.settings import MEMORY_FLAG, distinct_configurations

def _numeric_text(v):
    return F.regexp_replace(F.trim(v), "G$", "")


def setting_features(configs: DataFrame, domains: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per configuration with its numeric features, and the features' names.

    The features follow from ``domains`` alone, so stray values add none.
    """
    features = {}
    for r in domains.select("flag", "kind", "levels", "default").orderBy("position").collect():
        raw = F.try_element_at("parameters", F.lit(r.flag))
        raw = F.when(raw != "", raw)
        default = F.lit(r.default)
        if r.kind in ("i", "r"):
            if r.flag == MEMORY_FLAG:
                default = _numeric_text(default)
            features[f"f_{r.flag}"] = F.coalesce(_numeric_text(raw).try_cast("double"), default.try_cast("double"), F.lit(0.0))
        else:
            levels = r.levels or []
            value = F.coalesce(F.when(raw.isin(levels), raw), default)
            for i, level in enumerate(levels):
                features[f"f_{r.flag}_{i}"] = F.coalesce((value == level).cast("double"), F.lit(0.0))
    feats = distinct_configurations(configs).select(EXP, CFG, *(c.alias(name) for name, c in features.items()))
    return feats, list(features)


def config_costs(trials: DataFrame) -> DataFrame:
    """Mean successful cost per (experiment, configuration)."""
    ok = trials.distinct().where(F.col("execution_status") & F.col("cost").isNotNull())
    return ok.groupBy(EXP, CFG).agg(F.avg("cost").alias("mean_cost"), F.count(F.lit(1)).alias("n_trials"))


# Ridge penalties tried; the one with the lowest validation error is used.
REG_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def fit_cost_model(train: DataFrame, features: list[str], label: str = "rel") -> PipelineModel:
    """Ridge regression of ``label`` on the setting features.

    The penalty is chosen on a held-back quarter of the training rows, so a
    setting space with little signal shrinks towards the mean instead of
    overfitting the one-hot columns.
    """
    lr = LinearRegression(featuresCol="features", labelCol=label, elasticNetParam=0.0, standardization=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            lr,
        ]
    )
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_GRID).build()
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol=label, metricName="rmse"),
        trainRatio=0.75,
        seed=7,
    )
    return search.fit(train).bestModel


def with_relative_cost(costs: DataFrame) -> DataFrame:
    """Add the experiment's mean configuration cost and each cost relative to it."""
    exp_mean = costs.groupBy(EXP).agg(F.avg("mean_cost").alias("exp_mean"))
    return costs.join(exp_mean, EXP).withColumn("rel", F.col("mean_cost") / F.col("exp_mean"))


def predict(model: PipelineModel, feats: DataFrame, exp_mean: DataFrame) -> DataFrame:
    """Predicted cost = experiment mean x predicted relative cost."""
    scored = model.transform(feats.join(exp_mean, EXP, "left"))
    return scored.withColumn("predicted_cost", F.col("prediction") * F.col("exp_mean"))


def cost_model(trials: DataFrame, configs: DataFrame, domains: DataFrame) -> DataFrame:
    """Predicted mean cost for every configuration, tested or not.

    ``observed`` is the measured mean successful cost where there is one;
    configurations of experiments with no successful trial get no prediction.
    """
    feats, features = setting_features(configs, domains)
    costs = with_relative_cost(config_costs(trials))
    model = fit_cost_model(feats.join(costs, [EXP, CFG]), features)
    exp_mean = costs.select(EXP, "exp_mean").distinct()
    scored = predict(model, feats.join(costs.select(EXP, CFG, "mean_cost"), [EXP, CFG], "left"), exp_mean)
    return scored.select(
        EXP,
        CFG,
        F.col("mean_cost").isNotNull().alias("tested"),
        F.col("mean_cost").alias("observed"),
        "predicted_cost",
    )
