"""Fetch the registry and drop list feeds over HTTP, using the same schemas as the saved feeds.

Responses are stored raw and validated later like any saved response. Results are materialized to
shared storage immediately, so reusing a DataFrame does not repeat the HTTP requests.
"""

from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, now, replace

from edgelog.schema import SCHEMAS
from edgelog.storage.scratch import materialize

TIMEOUT_SECONDS = 30

Response = tuple[int | None, str | None]
HttpGet = Callable[[str], Response]


def http_get(url: str) -> Response:
    """Return the HTTP status and body. On failure the body is None, and the status may be too."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, UnicodeDecodeError):
        return None, None


def fetch_registry(
    asns: DataFrame,
    url_template: str,
    max_connections: int = 4,
    get: HttpGet = http_get,
) -> DataFrame:
    """Look up each ``asn`` with bounded concurrency, substituting it for ``{asn}`` in the URL."""
    url = replace(lit(url_template), lit("{asn}"), col("asn").cast("string"))
    requests = asns.select("asn", url.alias("url")).repartition(max_connections, "asn")
    return _fetch(requests, SCHEMAS["registry_responses"], get)


def fetch_droplist(spark: SparkSession, url: str, get: HttpGet = http_get) -> DataFrame:
    """Download the drop list once."""
    request = (
        spark.range(1, numPartitions=1)
        .select(now(), lit(url))
        .toDF("fetched_at", "url")
    )
    return _fetch(request, SCHEMAS["droplist_downloads"], get)


def _fetch(requests: DataFrame, schema: str, get: HttpGet) -> DataFrame:
    def fetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses, bodies = zip(*map(get, batch["url"].to_pylist()))
            yield (
                batch.drop_columns("url")
                .append_column("http_status", pa.array(statuses, pa.int32()))
                .append_column("body", pa.array(bodies, pa.string()))
            )

    return materialize(requests.mapInArrow(fetch_batches, schema))
