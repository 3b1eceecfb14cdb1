"""Classify and cluster clients by behavior, since user agent strings are easily spoofed."""

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    log1p,
    stddev_pop,
    when,
)

from edgelog.functions.clock import as_utc
from edgelog.functions.http import fraction_where
from edgelog.models.linear import fit_linear
from edgelog.operators.joins import Lookup
from edgelog.site import NOT_FOUND
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.star import Star


def _build_referer_flag_lookup(star: Star) -> Lookup:
    referer_flags = star.referers.filter("referer != ''").selectExpr(
        "referer_id", "true AS referred"
    )
    return Lookup(referer_flags, "referer_id")


def _build_behavior_features() -> dict[str, Column]:
    return {
        "log_requests": log1p(count("*")),
        "not_found_share": fraction_where(col("status") == NOT_FOUND),
        "no_referer_share": fraction_where(isnull("referred")),
        "http2_share": fraction_where(col("http2")),
    }


def _aggregate_by_client(facts: DataFrame, **aggregates: Column) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return facts.groupBy("client_ip").agg(*agg_exprs)


def classify_scanners(star: Star, cutoff: datetime) -> DataFrame:
    """Predict the scanner probability of each client first seen at or after ``cutoff``.

    Earlier clients are labeled using known scan paths. Paths are not features of the logistic
    regression, so it also detects scanners with unknown targets. The ``is_scanner`` label is
    included for comparison.
    """
    scan_lookup = Lookup(
        star.scan_targets.selectExpr("path_id", "true AS scan"), "path_id"
    )
    features = _build_behavior_features() | {
        "refused_share": fraction_where(
            expr(f"status DIV 100 = 4 AND status != {NOT_FOUND}")
        ),
        "redirected_share": fraction_where(
            expr("status DIV 100 = 3 AND status != 304")
        ),
        "revalidated_share": fraction_where(expr("status = 304")),
        "ipv6_share": fraction_where(col("ipv6")),
        "log_not_found": expr(
            f"log1p(count_if(status = {NOT_FOUND} AND referred IS NULL))"
        ),
        "log_time_spread": expr("log1p(stddev_pop(unix_seconds(time)))"),
    }
    is_train = col("first_seen") < as_utc(cutoff)
    clients, metrics = Scratch(star.facts.sparkSession).save_and_measure(
        _aggregate_by_client(
            star.join(star.timed_visits, _build_referer_flag_lookup(star), scan_lookup),
            is_scanner=count("scan") > 0,
            first_seen=F.min("time"),
            **features,
        ),
        scanner_share=avg(when(is_train, expr("double(is_scanner)"))),
    )
    if metrics["scanner_share"] in (None, 0, 1):
        # Training requires examples of both classes, so fall back to a constant score.
        score = lit(metrics["scanner_share"] or 0.0)
    else:
        estimator = LogisticRegression(maxIter=20, regParam=0.01, tol=1e-4)
        log_odds = fit_linear(
            estimator, clients.filter(is_train), list(features), "double(is_scanner)"
        )
        score = 1 / (1 + exp(-log_odds))
    return clients.filter(~is_train).select(
        "client_ip", "is_scanner", score.alias("score")
    )


def cluster_clients(star: Star, num_clusters: int = 5, num_runs: int = 3) -> DataFrame:
    """Return each client's features and its ``cluster`` from the lowest-cost k-means run."""
    features = _build_behavior_features()
    facts = star.join(
        star.facts.filter("client_ip IS NOT NULL"), _build_referer_flag_lookup(star)
    )
    scratch = Scratch(facts.sparkSession)
    clients, metrics = scratch.save_and_measure(
        _aggregate_by_client(facts, **features),
        clients=count("*"),
        **{f"mean_{name}": avg(name) for name in features},
        **{f"deviation_{name}": stddev_pop(name) for name in features},
    )
    if not metrics["clients"]:
        return clients.withColumn("cluster", lit(0))
    scaled = [
        (col(n) - metrics[f"mean_{n}"]) / (metrics[f"deviation_{n}"] or 1.0)
        for n in features
    ]
    feature_vector = array_to_vector(array(*scaled))

    # Deduplicate and weight by count: most clients make few requests and have identical features.
    profiles = scratch.save(clients.groupBy(*features).count()).withColumn(
        "features", feature_vector
    )
    kmeans = partial(KMeans, k=num_clusters, weightCol="count", maxIter=50, tol=0.01)
    fit_tasks = [partial(kmeans(seed=seed).fit, profiles) for seed in range(num_runs)]
    models = run_concurrently(scratch.spark, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(clients.withColumn("features", feature_vector))
    return predictions.select(*clients.columns, col("prediction").alias("cluster"))
