"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. Results are
materialized to shared scratch storage, so losing an executor recomputes at most part of one stage.

All stages handle texts of any length without truncation and return no rows for empty input. All but
the last preserve the input columns, whatever their names, and keep `n_chars` in sync with the text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.llm import mixing, packing, pii, quality, simhash, tokens
from mailtrail.llm.queries import read_corpus_table, get_tokenizer_path
from mailtrail.session import configure, job_session
from mailtrail.sources.folders import ScratchFolder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and filter out low-quality documents.

    Drops texts that are null, short, repetitive or have too little left after stripping. Values
    exactly at a threshold pass. Null sources are grouped as one source. Duplicate rows and rows
    with a null id are evaluated like any other.
    """
    configure(spark)
    return quality.filter_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Null and empty texts form one cluster. Ties on id are broken by text order. Rows with a null id
    are always kept.
    """
    configure(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with a placeholder for their type, such as `[EMAIL]`.

    All rows are kept, including duplicates. Null and empty texts are unchanged. Overlapping spans
    are merged into one placeholder with the type of the first span.
    """
    return pii.mask_personal_data(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing across sources, languages and topics.

    Null texts and texts with no words are dropped. A null source or language is its own category.
    Rows with the same id, including a null id, get the same random draw.
    """
    configure(spark)
    return mixing.sample_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2,048-token sequence.

    A null or empty text yields only the EOS token. Duplicate rows and rows with a null id are each
    packed, with ties on length resolved by input order. Other columns are dropped.
    """
    chunks_df = tokens.tokenize_into_pieces(docs, get_tokenizer_path())
    return packing.pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`.

    Once a stage's output is written, its intermediate tables and the previous output are released.
    This limits scratch usage to what one stage needs, rather than a copy of the corpus per stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = ScratchFolder(spark, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_output.path, mode="append")
        if previous_output:
            previous_output.release()
        docs = spark.read.schema(result_df.schema).parquet(stage_output.path)
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    placed = run(job_session("corpus-pipeline"), arguments.tables)
    packing.assemble_sequences(placed).write.parquet(arguments.output)
