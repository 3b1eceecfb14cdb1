"""Preconfigured corpus pipelines over whole tables, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``benchmark``, ``embeddings`` and ``pages`` Parquet tables.
"""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, sha2

from edgelog.llm import (
    decontamination,
    embeddings,
    language,
    licenses,
    pieces,
    pii,
    repeats,
    simhash,
    warc,
)
from edgelog.llm.piece_model import PieceModel
from edgelog.llm.pii_labelers import BASE_KINDS
from edgelog.sources.tables import get_table_path
from edgelog.storage.scratch import Scratch

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# DuckDB reference query for the expected archive contents.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 100
                       THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
                  END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referring
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's metadata.

    A revisit record takes its size and digest from the response it refers to. Any record error
    fails the job.
    """
    scratch = Scratch(spark)
    pages_df = read_corpus_table(spark, data_dir, "pages")
    files = warc.write_archives(
        pages_df, f"{scratch.path}/archives", datetime.now(timezone.utc)
    )
    revisit_headers = "('warc-type', 'warc-record-id', 'warc-refers-to')"
    records_df = warc.read_archives(files).selectExpr(
        "archive",
        "offset",
        f"map_filter(headers, (name, value) -> name IN {revisit_headers}) AS headers",
        f"bigint(headers['{warc.PAGE_ID_FIELD.lower()}']) AS page_id",
        "IF(error IS NULL, bigint(length(payload)), raise_error(error)) AS size",
        "sha2(payload, 256) AS digest",
    )
    return warc.resolve_revisits(
        scratch.save(records_df), "page_id", "size", "digest"
    ).selectExpr(
        "page_id",
        "coalesce(original.size, size) AS payload_bytes",
        "coalesce(original.digest, digest) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "original.page_id AS refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, coverage and matched tiles."""
    benchmark = decontamination.Benchmark(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.find_contamination(
        read_corpus_table(spark, data_dir), benchmark
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 400 bytes or more and summarise the result per document."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir), min_length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity cutoff of 0.9."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    docs_df = read_corpus_table(spark, data_dir)
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, highest-priority rule score and base match stats."""

    def labels_sql(detections: str) -> str:
        return f"array_join(array_sort(array_distinct({detections}.label)), ',')"

    base_detections = "filter(detections, d -> d.base)"
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        f"bigint(size({base_detections})) AS n_base",
        f"bigint(array_min({base_detections}.start)) AS first_word",
        f"bigint(array_max({base_detections}.start)) AS last_word",
        f"{labels_sql(base_detections)} AS base_labels",
        f"{labels_sql('filter(detections, d -> d.base OR NOT d.suppressed)')} AS labels",
        "coalesce(array_max(detections.priority), 0) / 100D AS score",
    )


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""

    def format_spans(spans: str) -> Column:
        span_strings = expr(
            f"transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return array_join(span_strings, ",")

    docs_df = read_corpus_table(spark, data_dir)
    counts = (
        expr(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in BASE_KINDS
    )
    return pii.detect_pii(docs_df, pii.fit_pii_model(docs_df)).select(
        "doc_id",
        *counts,
        sha2(format_spans("filter(spans, s -> s.base)"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.encode(read_corpus_table(spark, data_dir), load_piece_model())


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component.

    Uses 3-word shingles and a maximum Hamming distance of 3.
    """
    docs_df = read_corpus_table(spark, data_dir)
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
