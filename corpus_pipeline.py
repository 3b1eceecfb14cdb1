"""Corpus pipeline: language filtering, deduplication, decontamination, PII masking, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve the input columns.
Stages accept null and duplicate ids, other null values and extra columns, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from edgelog.llm import decontamination, language, pieces, pii, simhash
from edgelog.llm.plans import load_piece_model, read_corpus_table
from edgelog.storage.scratch import Scratch, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a labelled language."""
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate group; blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table; null texts are kept."""
    benchmark = decontamination.Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` for the modified rows."""
    masked_text = pii.fit_pii_model(docs).masked("text")
    n_chars = when(masked_text != col("text"), length(masked_text)).otherwise(
        col("n_chars")
    )
    return docs.withColumns({"text": masked_text, "n_chars": n_chars})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` for each row.

    Null text is treated as empty.
    """
    return pieces.encode(docs, load_piece_model())


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage and read back, so losing an executor
    recomputes at most part of one stage. Only the final output is kept after the run.
    """
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
