"""Builders for small test corpora. All texts, license notices and benchmark items are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.frames import create_local_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "!!! ???",
    "x",
    "ÉCOLE İstanbul K 𝔘𝔫𝔦 梦 梦 \x00\x1f\x7f",
    "ha " * 400,
]


def make_random_words(seed: object, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, so that texts from different seeds share no passage."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def make_random_text(seed: object, length: int) -> str:
    return " ".join(make_random_words(seed, length))


def replace_random_words(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edit_positions = random.Random(str(seed)).sample(range(len(words)), num_edits)
    return [
        f"e{seed}x{i}" if i in edit_positions else word for i, word in enumerate(words)
    ]


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with multiple partitions, using each text's index as its ``doc_id``."""
    return make_documents_df_with_ids(spark, list(enumerate(texts)))


def make_documents_df_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def write_corpus(
    corpus_dir: Path, extra_columns: tuple[str, ...] = (), **tables: list[tuple]
) -> str:
    """Write a corpus with ``extra_columns`` added to every table and return its path. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in (
            column for column in extra_columns if column not in schema.names
        ):
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read(corpus_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet")
