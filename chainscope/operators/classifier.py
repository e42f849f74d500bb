"""Score ledger addresses for likelihood of being a reported scam address.

Per-address behaviour is summarised with distributed aggregations (incoming
and outgoing counts, values, distinct counterparties, activity span), the
registry supplies the label (an address listed by any entry, compared after
lower-casing and trimming, since listings vary in case and padding), and a
logistic regression from Spark ML is trained on a deterministic hash split
of the addresses.  Training is itself distributed (each iteration is one
aggregation over the feature rows), so it scales with the address count.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.functions.units import WEI_PER_ETHER
from chainscope.session import ensure_checkpoint_dir

FEATURES = [
    "log_in_count",
    "log_in_ether",
    "log_in_senders",
    "log_out_count",
    "log_out_ether",
    "log_out_recipients",
    "in_nonzero_share",
    "log_mean_in_ether",
    "log_active_days",
    "sender_repeat",
]


def address_features(tx: DataFrame) -> DataFrame:
    """Behavioural features per address (senders and non-empty recipients)."""
    ether = F.col("value").cast("double") / F.lit(float(WEI_PER_ETHER))
    incoming = (
        tx.where(F.col("to_address") != "")
        .groupBy(F.col("to_address").alias("address"), F.col("from_address").alias("peer"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.coalesce(ether, F.lit(0.0))).alias("eth"),
            F.count(F.when(F.col("value") != 0, 1)).alias("nz"),
            F.min("block_timestamp").alias("t0"),
            F.max("block_timestamp").alias("t1"),
        )
        .groupBy("address")
        .agg(
            F.sum("n").alias("in_count"),
            F.sum("eth").alias("in_ether"),
            F.count(F.lit(1)).alias("in_senders"),
            F.sum("nz").alias("in_nonzero"),
            F.min("t0").alias("in_t0"),
            F.max("t1").alias("in_t1"),
        )
    )
    outgoing = (
        tx.groupBy(F.col("from_address").alias("address"), F.col("to_address").alias("peer"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(ether, F.lit(0.0))).alias("eth"))
        .groupBy("address")
        .agg(
            F.sum("n").alias("out_count"),
            F.sum("eth").alias("out_ether"),
            F.count(F.lit(1)).alias("out_recipients"),
        )
    )
    both = incoming.join(outgoing, "address", "full_outer").where(F.col("address").isNotNull())
    z = F.lit(0)

    def lg(c):
        return F.log1p(F.coalesce(F.col(c).cast("double"), z.cast("double")))

    in_count = F.coalesce(F.col("in_count"), z)
    return both.select(
        "address",
        lg("in_count").alias("log_in_count"),
        lg("in_ether").alias("log_in_ether"),
        lg("in_senders").alias("log_in_senders"),
        lg("out_count").alias("log_out_count"),
        lg("out_ether").alias("log_out_ether"),
        lg("out_recipients").alias("log_out_recipients"),
        F.coalesce(F.col("in_nonzero") / F.col("in_count"), z.cast("double")).alias(
            "in_nonzero_share"
        ),
        F.log1p(F.coalesce(F.col("in_ether") / F.col("in_count"), z.cast("double"))).alias(
            "log_mean_in_ether"
        ),
        F.log1p(
            F.coalesce((F.col("in_t1") - F.col("in_t0")) / F.lit(86400.0), z.cast("double"))
        ).alias("log_active_days"),
        F.coalesce(in_count / F.greatest(F.col("in_senders"), F.lit(1)), z.cast("double")).alias(
            "sender_repeat"
        ),
    )


def listed_addresses(registry: DataFrame) -> DataFrame:
    """Distinct registry addresses, normalised to lower case without padding."""
    return (
        registry.select(F.explode("addresses").alias("a"))
        .select(F.lower(F.trim("a")).alias("address"))
        .distinct()
    )


def split_of(address_col: str = "address", test_share: int = 20) -> F.Column:
    """Deterministic train/test assignment from a hash of the address."""
    return F.when(
        F.pmod(F.xxhash64(F.col(address_col)), F.lit(100)) < test_share, F.lit("test")
    ).otherwise(F.lit("train"))


def scam_address_scores(tx: DataFrame, registry: DataFrame, seed: int = 7) -> DataFrame:
    """Every ledger address with its scam score, registry label and split.

    Columns: address, score (model probability of being listed), listed
    (registry label), split ('train' or 'test').  The model is fitted on the
    train split only, so scores on the test split measure held-out skill.
    """
    feats = address_features(tx)
    labels = listed_addresses(registry).select("address", F.lit(1.0).alias("label"))
    # The feature table is written once (reliable checkpoint) and read by
    # both the fit and the scoring pass, instead of aggregating the
    # transactions twice.
    ensure_checkpoint_dir(tx.sparkSession)
    data = (
        feats.join(labels, "address", "left")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
        .withColumn("split", split_of())
        .checkpoint(eager=True)
    )
    train = data.where(F.col("split") == "train")
    # Balance the classes: positives are rare.
    rates = train.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    p = min(max(rates, 1e-6), 1 - 1e-6)
    weighted = train.withColumn(
        "w", F.when(F.col("label") == 1.0, F.lit(0.5 / p)).otherwise(F.lit(0.5 / (1 - p)))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.01
            ),
        ]
    )
    _, scaler, regression = pipeline.fit(weighted).stages
    # The fitted model as a plain expression, so that the result's plan holds numbers
    # instead of model objects.
    margin = F.lit(regression.intercept)
    for name, weight, mean, std in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if std:
            margin += (F.col(name) - float(mean)) * float(weight / std)
    return data.select(
        "address",
        (1 / (1 + F.exp(-margin))).alias("score"),
        F.col("label").cast("boolean").alias("listed"),
        "split",
    )
