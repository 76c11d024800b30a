"""Corpus preprocessing: quality filtering, deduplication, PII masking, mixing and tokenization.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
``run`` materializes every result as Parquet in the shared checkpoint directory and reads it back,
so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starcast.llm import dedup, mixing, quality, queries
from starcast.llm.minhash import MinHash
from starcast.llm.pii.replacement import replace_personal_data
from starcast.llm.tables import load, unique_column_name, stored
from starcast.scratch import discard


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null texts and texts without words are scored like any other. If there are no labels, no
    document reaches the threshold. Long texts are not truncated, duplicate rows are kept or dropped
    together, extra columns pass through regardless of name, and empty input yields empty output.
    """
    score_col = unique_column_name(docs, "score")
    scored = quality.score(docs, queries.train_quality_model(spark, sf_dir), score_col)
    return scored.filter(col(score_col) >= queries.QUALITY_THRESHOLD).drop(score_col)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% overlap of 5-word shingles), keeping the lowest id per cluster.

    Duplicate rows collapse to one. Texts without words and rows with a null id are never treated as
    duplicates. Long texts are not truncated, extra columns pass through regardless of name, and
    empty input yields empty output.
    """
    return dedup.drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts.

    No rows are dropped, and rows without PII are unchanged, including null and empty texts. Long
    texts are scanned in full, duplicate rows are masked identically, extra columns pass through
    regardless of name, and empty input yields empty output.
    """
    spans_col = unique_column_name(docs, "spans")
    masked = replace_personal_data(docs, queries.get_surrogate_key(spark), spans_col)
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) documents to reach source weights of 1, 2, 3, ...

    The null source sorts last. Texts without words have zero weight but are sampled at their
    source's rate. Long texts are never split, duplicate rows count separately, extra columns pass
    through regardless of name, and empty input yields empty output.
    """
    return mixing.apply_mix(docs, queries.plan_standard_mix(mixing.measure(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each row and a SHA-256 digest of the decoded text.

    Null and empty texts produce no tokens, long texts are not truncated, and duplicates are kept.
    Input columns other than id, language and source are dropped. Empty input yields empty output.
    """
    tokens = queries.tokenize_documents(docs)
    return tokens.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_class),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous = docs
        docs = stored(stage(spark, docs, sf_dir), name)
        discard(previous)
    return docs
