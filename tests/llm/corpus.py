"""Test data helpers for the corpus tests. All texts, names and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.operators.keyed import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score size position copies label priority node root bucket signature digest payload language "
    "confidence token_ids decoded replaced speaker content vector cell rank kind value threshold "
    "_record _attached _row _mentions _rule _is_first _score _spans"
).split()


def make_text(n_words: int, seed: int) -> str:
    """Generate random text that shares no shingles with text from other seeds."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, ...) tuples; omitted columns are null."""
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("conversations", "documents", "embeddings", "pages"):
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))
