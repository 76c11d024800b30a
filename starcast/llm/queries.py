"""Named corpus queries. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    desc,
    length,
    row_number,
    sha2,
    size,
)

from starcast.llm import bpe, chat, dedup, language, mixing, quality
from starcast.llm.archives.reader import read_packages
from starcast.llm.archives.writer import PAGE_ID_FIELD, payload_digest, write_packages
from starcast.llm.audit.divergence import profile_sources
from starcast.llm.minhash import MinHash
from starcast.llm.pii.replacement import replace_personal_data
from starcast.llm.search.exact_join import exact_top_k
from starcast.llm.search.graph_search import search_graph
from starcast.llm.search.nn_descent import build_graph
from starcast.llm.search.voronoi import InnerProduct
from starcast.llm.tables import load, stored
from starcast.llm.tokens.dataset import write_tokens
from starcast.llm.trie.prefixes import build_trie
from starcast.operators.keyed import lookup
from starcast.scratch import new_folder

log = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.starcast.surrogates.secret"

_QUERY_VECTOR_FILTER = "vec_id % 100 = 0"


def graph_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a top-10 graph search over the non-zero embeddings, using every 100th id as a query."""
    embeddings = load(spark, data_dir, "embeddings").filter(
        "exists(embedding, x -> x <> 0)"
    )
    return search_graph(
        build_graph(embeddings), embeddings.filter(_QUERY_VECTOR_FILTER), k=10
    )


def exact_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th embedding, quantized as floor(1024 * x)."""
    quantize_expr = "if(abs(x) < double('inf'), floor(1024 * double(x)), NULL)"
    embeddings = load(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )
    return exact_top_k(
        embeddings, embeddings.filter(_QUERY_VECTOR_FILTER), k=10, measure=InnerProduct
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = load(spark, data_dir, "documents")
    return tokenize_documents(documents).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report their positions."""
    masked = replace_personal_data(
        load(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_key(spark),
    )
    return masked.withColumn("n_replaced", size("replaced"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per conversation and speaker, targeting that speaker's turns."""
    return chat.build_speaker_examples(load(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    scored = quality.score(
        load(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    is_high_quality = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_held_out(), "score", is_high_quality.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on four-word shingles."""
    documents = load(spark, data_dir, "documents")
    return dedup.find_duplicate_clusters(
        documents, MinHash(shingle_words=4)
    ).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and report the payload found for each page."""
    packages = write_packages(
        load(spark, data_dir, "pages"), new_folder(spark, "archives")
    )
    records = read_packages(packages).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        "record_type",
        coalesce(col("fields")["warc-refers-to"], "record_id").alias("response"),
        length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
    )
    records = stored(records, "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS response_page", "payload_bytes", "payload_digest"
    )
    pages = records.select("page_id", "record_type", "response")
    return lookup(pages, responses.distinct(), "response").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, including repeats."""
    doc_sizes = mixing.measure(load(spark, data_dir, "documents"))
    return mixing.count_copies(doc_sizes, plan_standard_mix(doc_sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = load(spark, data_dir, "documents")
    model = language.train(documents.filter(~_is_held_out()))
    return language.detect_language(documents, model).select(
        "doc_id",
        _is_held_out(),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "accepted",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source, rank other sources by distance and list the top 50 distinctive terms."""
    profiles = profile_sources(
        load(spark, data_dir, "documents"), min_documents=30, smoothing=5
    )
    distance_window = Window.partitionBy("lang", "source").orderBy(
        desc("distance"), "other"
    )
    pairs = profiles.distances().withColumn("rank", row_number().over(distance_window))
    terms = profiles.distinctive_terms(50)
    return pairs.selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "distance AS value", "rank"
    ).union(terms.selectExpr("lang", "source", "'term'", "term", "excess", "rank"))


def packed_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then read back each one's offset and checksum."""
    documents = load(spark, data_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    tokens = write_tokens(
        documents, _tokenizer_path(BYTE_TOKENIZER_FILE), output_dir, EOS_TOKEN_ID
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return tokens.documents().select("doc_id", "start", "n_tokens", checksum)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per prefix trie node, keyed by its smallest conversation id and its depth."""
    nodes = build_trie(turns, conversations).with_end_digests()
    count_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier for a data directory, excluding the held-out 25% of labels."""
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train(load(spark, data_dir, "documents"), labels)


def plan_standard_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix with source weights cycling through 1, 2 and 3, capped at three epochs."""
    return mixing.plan_mix(
        doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS), max_epochs=3
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate key. The fallback key is public and only safe for testing."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so surrogates come from a public key", SURROGATE_KEY_CONF
        )
    return (key or "public trial key").encode()


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and SHA-256 digests of the ids and the decoded text."""
    path = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ids_as_string = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(documents, path).withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "ids_sha256": sha2(ids_as_string, 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")
