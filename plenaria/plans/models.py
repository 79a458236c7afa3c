"""Learned views of the alignment history, trained with Spark ML.

* ``alignment_forecast`` predicts each member's value in the latest quarter
  from earlier quarters only, with a linear model over lag features.  The
  model is checked against the "repeat the latest value" rule on the last
  quarter before the target, using only data before the target, and the rule
  is used instead when the model does not beat it there.
* ``alignment_clusters`` groups members by their quarterly profiles with
  k-means, to show voting blocs across parties.

Feature windows run per member over at most one row per quarter.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CLUSTER_SCHEMA = (
    "id int, nome_eleitoral_atual string, partido_atual string, cluster int, quarters bigint, mean_alignment double, spread double"
)
FEATURES = ["last_value", "mean_before", "mean_last4", "second_last", "n_before"]


def lag_features(latest: DataFrame) -> DataFrame:
    """For every member quarter, features from that member's earlier quarters."""
    w = Window.partitionBy("id").orderBy("trimestre")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last4 = w.rowsBetween(-4, -1)
    v = F.col("perc_governismo_trimestre").cast("double")
    return latest.select(
        "id", "trimestre", v.alias("value"),
        F.lag(v, 1).over(w).alias("last_value"),
        F.lag(v, 2).over(w).alias("second_last"),
        F.avg(v).over(before).alias("mean_before"),
        F.avg(v).over(last4).alias("mean_last4"),
        F.count(v).over(before).cast("double").alias("n_before"),
    )


def _fit(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="value", regParam=0.1, elasticNetParam=0.0)
    return assembler, lr.fit(assembler.transform(train))


def _predict(assembler, model, rows: DataFrame) -> DataFrame:
    pred = model.transform(assembler.transform(rows))
    return pred.withColumn("predicted", F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("prediction"))))


def _mae(df: DataFrame, col: str) -> float:
    return df.agg(F.avg(F.abs(F.col(col) - F.col("value")))).first()[0] or 0.0


def alignment_forecast(latest: DataFrame) -> DataFrame:
    """One row per member with a value in the latest quarter T and at least
    two earlier quarters: the predicted and the actual T value."""
    feats = lag_features(latest).checkpoint(eager=True)
    target = feats.agg(F.max("trimestre")).first()[0]
    feats = feats.where(F.col("n_before") >= 2)
    test = feats.where(F.col("trimestre") == F.lit(target))
    history = feats.where(F.col("trimestre") < F.lit(target))

    use_model = False
    check_q = history.agg(F.max("trimestre")).first()[0]
    if check_q:
        train_early = history.where(F.col("trimestre") < check_q)
        check = history.where(F.col("trimestre") == check_q)
        if not train_early.isEmpty() and not check.isEmpty():
            assembler, model = _fit(train_early)
            checked = _predict(assembler, model, check)
            use_model = _mae(checked, "predicted") <= _mae(checked, "last_value")

    if use_model:
        assembler, model = _fit(history)
        out = _predict(assembler, model, test)
    else:
        out = test.withColumn("predicted", F.col("last_value"))
    return out.select(
        F.col("id").cast("int").alias("id"),
        F.col("predicted").cast("double").alias("predicted"),
        F.col("value").cast("int").alias("actual"),
    )


def alignment_clusters(latest: DataFrame, party: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of members' quarterly profiles.

    A profile is the member's value in every quarter (its own mean where a
    quarter is missing) plus its mean and spread; features are standardised.
    ``party`` maps id to current party and electoral name.  Rows without a
    chamber id belong to no known member and form no profile.
    """
    latest = latest.where(F.col("id").isNotNull())
    if latest.isEmpty():
        return latest.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
    quarters = sorted(r[0] for r in latest.select("trimestre").distinct().collect())
    names = [f"q_{q.isoformat()}" for q in quarters]
    wide = latest.groupBy("id").pivot("trimestre", quarters).agg(
        F.first(F.col("perc_governismo_trimestre").cast("double"))
    ).toDF("id", *names)
    summary = latest.groupBy("id").agg(
        F.avg("perc_governismo_trimestre").alias("mean_alignment"),
        F.coalesce(F.stddev_pop("perc_governismo_trimestre"), F.lit(0.0)).alias("spread"),
        F.count(F.lit(1)).alias("quarters"),
    )
    profile = wide.join(summary, "id")
    profile = profile.select(
        "id", "mean_alignment", "spread", "quarters",
        *[F.coalesce(F.col(n), F.col("mean_alignment")).alias(n) for n in names],
    )
    assembler = VectorAssembler(inputCols=names + ["mean_alignment", "spread"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    assembled = assembler.transform(profile)
    scaled = scaler.fit(assembled).transform(assembled)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    clustered = kmeans.fit(scaled).transform(scaled)
    return clustered.join(party, clustered["id"].cast("bigint") == party["id"], "left").select(
        clustered["id"].cast("int").alias("id"),
        party["nome_eleitoral_atual"], party["partido_atual"],
        F.col("cluster").cast("int").alias("cluster"),
        F.col("quarters").cast("bigint").alias("quarters"),
        F.col("mean_alignment").cast("double").alias("mean_alignment"),
        F.col("spread").cast("double").alias("spread"),
    )
