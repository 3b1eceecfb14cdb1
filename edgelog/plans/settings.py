"""Site and date settings shared by the plans."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from edgelog.functions.clock import DAY
from edgelog.site import Site
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.star import Star

SITE = Site("blog.example.org")
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
# Models train on data before this cutoff; the last week is held out for scoring.
TRAIN_UNTIL = AS_OF - timedelta(days=7)
NEW_CLIENTS_FROM = AS_OF - timedelta(days=30)
RETENTION_CUTOFF = AS_OF - timedelta(days=30)
BACKFILL_FROM = date(2023, 12, 11)
# Seconds per partition of decoded lines: a day for daily catch-up runs, less for frequent batches.
STREAM_PERIOD = DAY


def star(spark: SparkSession, folder: str) -> Star:
    """Load the site's star schema from a folder of exported tables."""
    return Star.from_export(spark, folder, SITE)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a new one in shared scratch space."""
    return output or Scratch(spark).path
