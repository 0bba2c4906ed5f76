"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailtrail.sql_specs import load_spec

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "a",
):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(*id_and_text) for id_and_text in enumerate(texts)],
    )


def generate_text(seed: object, words: int = 80) -> str:
    """Generate a single line of random words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 9)))
        for _ in range(words)
    )


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and a dotted `a.b` column, each with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in (*names, "a.b")})


def preserves_extra_columns(df: DataFrame, *names: str) -> bool:
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in (*names, "a.b"))


def run_sql_spec(data_dir: str, table_name: str, spec_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{Path(data_dir) / table_name}.parquet'"
        )
        return connection.sql(load_spec(spec_name)).to_arrow_table()
