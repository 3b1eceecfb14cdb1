"""Per-request models, trained on requests before a cutoff and applied to the rest."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p, regexp_extract

from edgelog.functions.clock import as_utc
from edgelog.functions.http import is_cache_hit
from edgelog.models.smoothing import SmoothedMeans
from edgelog.operators.joins import Lookup
from edgelog.warehouse.star import Star


def _split_train_test(
    facts: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    cutoff = as_utc(cutoff)
    is_test = (col("time") >= cutoff) & (col("date") >= cutoff.date())
    return facts.filter(col("time") < cutoff), facts.filter(is_test)


def predict_cache_miss(star: Star, cutoff: datetime) -> DataFrame:
    """Return the cache miss probability and actual outcome of each request from ``cutoff`` on.

    A path's own miss rate is weighted by its sample size. Rare and unseen paths fall back to the
    rate of their site section, and then of their file type.
    """
    paths = star.paths.select(
        "path_id",
        regexp_extract("url_path", r"(\.\w+|/)\z", 1).alias("file_type"),
        regexp_extract("url_path", r"\A/([^/]*)/", 1).alias("section"),
    )
    facts = star.facts.filter("cache_state IS NOT NULL").withColumn(
        "missed", ~is_cache_hit()
    )
    train_df, test_df = (
        star.join(df, Lookup(paths, "path_id"))
        for df in _split_train_test(facts, cutoff)
    )
    model = SmoothedMeans.fit(
        train_df, "missed", ["file_type", "section", "path_id"], prior_weight=10
    )
    return model.predict(test_df, "probability", ["id"]).select(
        "id", "missed", "probability"
    )


def predict_duration(star: Star, cutoff: datetime) -> DataFrame:
    """Return the predicted and actual response time of each request from ``cutoff`` on.

    Durations span orders of magnitude, so the target is log-transformed. Cache state and size are
    modeled jointly, since size dominates cache hit latency but is minor next to an origin fetch.
    """
    facts = star.facts.filter("response_duration_us >= 0").withColumns(
        {
            "log_us": log1p("response_duration_us"),
            "size_class": expr("floor(log2(response_bytes + 1D))"),
        }
    )
    train_df, test_df = _split_train_test(facts, cutoff)
    levels = ["cache_state", "size_class", "status"]
    model = SmoothedMeans.fit(train_df, "log_us", levels, prior_weight=2)
    return model.predict(test_df, "expected", ["id"]).selectExpr(
        "id", "response_duration_us AS actual_us", "expm1(expected) AS expected_us"
    )
