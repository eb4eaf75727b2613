"""Held-out accuracy of the run-time model."""

from pyspark.sql import functions as F

from logtrial.operators import cost_model as cm
from logtrial.operators import race


def test_held_out_configurations(spark, sf001):
    d = sf001
    trials = race.split_trials(spark.read.parquet(f"{d}/trials.parquet"), spark.read.parquet(f"{d}/instances.parquet"), "training")
    configs, domains = spark.read.parquet(f"{d}/configurations.parquet"), spark.read.parquet(f"{d}/domains.parquet")
    feats, features = cm.setting_features(configs, domains)
    costs = cm.with_relative_cost(cm.config_costs(trials))
    held = F.pmod(F.xxhash64("experiment_id", "configuration_id"), F.lit(5)) == 0
    train_costs = costs.where(~held)
    model = cm.fit_cost_model(feats.join(train_costs, ["experiment_id", "configuration_id"]), features)
    exp_mean = cm.with_relative_cost(train_costs.select("experiment_id", "configuration_id", "mean_cost")).select(
        "experiment_id", "exp_mean"
    ).distinct()
    test = costs.where(held).select("experiment_id", "configuration_id", F.col("mean_cost").alias("observed"))
    scored = cm.predict(model, feats.join(test, ["experiment_id", "configuration_id"]), exp_mean).where(
        F.col("exp_mean").isNotNull()
    )
    r = scored.agg(
        F.sqrt(F.avg((F.col("predicted_cost") - F.col("observed")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("exp_mean") - F.col("observed")) ** 2)).alias("mean_only"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert r.n > 10
    # The settings carry little signal in these tables; the model must at
    # least not be worse than predicting each experiment's mean.
    assert r.model <= 1.05 * r.mean_only


def test_planted_effect_is_found(spark):
    """Made-up configurations: "slow" doubles the cost, and each worker takes off a little."""
    domains = spark.createDataFrame(
        [(1, "workers", "i", None, "1"), (2, "mode", "c", ["fast", "slow"], "fast")],
        "position int, flag string, kind string, levels array<string>, default string",
    )
    rows = [(1, i, {"workers": str(i % 7), "mode": ["fast", "slow", "stray"][i % 3]}) for i in range(120)]
    configs = spark.createDataFrame(rows, "experiment_id bigint, configuration_id bigint, parameters map<string,string>")
    feats, features = cm.setting_features(configs, domains)
    assert features == ["f_workers", "f_mode_0", "f_mode_1"]
    cost = 100 * (1 + F.col("f_mode_1")) - 5 * F.col("f_workers")
    known = feats.withColumn("mean_cost", cost)
    means = known.groupBy("experiment_id").agg(F.avg("mean_cost").alias("exp_mean"))
    train = known.where("configuration_id < 90").join(means, "experiment_id").withColumn("rel", F.col("mean_cost") / F.col("exp_mean"))
    scored = cm.predict(cm.fit_cost_model(train, features), known.where("configuration_id >= 90"), means)
    worst = scored.agg(F.max(F.abs(F.col("predicted_cost") - F.col("mean_cost")))).first()[0]
    assert worst < 5
