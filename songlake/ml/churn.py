"""Churn prediction: which users will cancel, learned from the cancellations in the log.

Features describe each user's activity before their first cancellation step (all rows for
users who never cancel), never the cancellation pages themselves: page shares, listening
intensity, feedback, ads, errors, plan pages and span of activity. Users are split into
training and held-out sets by a hash of the user id alone. Each row meets its user's cutoff
in a salted join, aggregation is one grouped pass with partial aggregation, and the model is
Spark ML's logistic regression, trained distributed. The features are kept in the folder
``spark.checkpoint.dir``, so that the log is joined and grouped once and not in every pass of the
training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.functions import epoch_ms_to_timestamp, is_known_user
from songlake.operators import salted_join
from songlake.session import checkpoint_root
from songlake.sources.tables import read_inputs

CANCEL_PAGES = ["Cancel", "Cancellation Confirmation"]
# App pages whose share of a user's actions is a feature.
FEATURE_PAGES = [
    "NextSong", "Home", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Logout", "Help", "Settings", "Save Settings", "About", "Error", "Upgrade", "Submit Upgrade",
    "Downgrade", "Submit Downgrade",
]
HELD_OUT_BUCKETS = 5


def held_out(user_id: str = "userId"):
    """About one user in five, chosen by a hash of the user id alone."""
    return F.pmod(F.xxhash64(F.col(user_id)), F.lit(HELD_OUT_BUCKETS)) == 0


def churn_features(log: DataFrame) -> DataFrame:
    """One row per logged-in user: ``label`` (confirmed a cancellation) and numeric features
    from rows before the user's first cancellation step. Rows without a time count for the label
    only."""
    known = log.where(is_known_user())
    rows = known.where(F.col("ts").isNotNull())
    cutoff = known.groupBy("userId").agg(
        F.min(F.when(F.col("page").isin(CANCEL_PAGES), F.col("ts"))).alias("cutoff"),
        F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("label"),
    )
    # One row per user on the right; the busiest account is spread over salted partitions.
    before = salted_join(rows, cutoff.select("userId", "cutoff"), ["userId"]).where(
        (F.col("cutoff").isNull() | (F.col("ts") < F.col("cutoff"))) & ~F.col("page").isin(CANCEL_PAGES)
    )
    page_counts = [F.count_if(F.col("page") == p).alias(f"n_{i}") for i, p in enumerate(FEATURE_PAGES)]
    agg = before.groupBy("userId").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(F.to_date(epoch_ms_to_timestamp("ts"))).alias("days"),
        ((F.max("ts") - F.min("ts")) / F.lit(86_400_000.0)).alias("span_days"),
        F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
        F.max((F.col("gender") == "M").cast("double")).alias("male"),
        *page_counts,
    )
    actions = F.greatest(F.col("actions"), F.lit(1))
    features = {
        "log_actions": F.log1p("actions"),
        "sessions_per_day": F.col("sessions") / F.greatest(F.col("days"), F.lit(1)),
        "actions_per_session": F.col("actions") / F.greatest(F.col("sessions"), F.lit(1)),
        "actions_per_day": F.col("actions") / F.greatest(F.col("span_days"), F.lit(1.0)),
        "log_span_days": F.log1p("span_days"),
        "active_day_share": F.col("days") / F.greatest(F.col("span_days"), F.lit(1.0)),
        "paid_share": F.coalesce("paid_share", F.lit(0.0)),
        "hours_listened": F.col("seconds") / 3600.0,
        "male": F.coalesce("male", F.lit(0.0)),
        **{f"share_{i}": F.col(f"n_{i}") / actions for i in range(len(FEATURE_PAGES))},
    }
    users = cutoff.select("userId", "label").join(agg, "userId", "left").fillna(0)
    return users.select("userId", F.col("label").cast("int").alias("label"), *[c.alias(n) for n, c in features.items()])


def churn_classifier(log: DataFrame, seed: int = 7) -> DataFrame:
    """Churn score in [0, 1] for every logged-in user, from a model trained on the users not
    held out. Columns: userId, label, held_out, churn_score."""
    checkpoint_root(log.sparkSession)
    feats = churn_features(log).withColumn("held_out", held_out()).checkpoint()
    names = [c for c in feats.columns if c not in ("userId", "label", "held_out")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05, elasticNetParam=0.0,
                               maxIter=200),
        ]
    )
    train = feats.where(~F.col("held_out")).withColumn("label", F.col("label").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(feats)
    return scored.select(
        "userId", "label", "held_out", vector_to_array("probability")[1].alias("churn_score")
    )


def churn_classifier_job(spark, data_dir: str) -> DataFrame:
    """Churn scores for all users, with the held-out split marked."""
    return churn_classifier(read_inputs(spark, data_dir)[0])
