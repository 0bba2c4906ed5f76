"""Full-table queries for each corpus operator, reading one `<table>.parquet` per input."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtrail.llm import (
    impact_search,
    licenses,
    main_text,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    tokens,
    url_rules,
    warc,
)
from mailtrail.session import configure
from mailtrail.sources.folders import materialize, new_scratch_path

EMBEDDING_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = [
    (url_rules.ALLOW, "com", "/"),
    (url_rules.BLOCK, "example.com", "/en/"),
    (url_rules.ALLOW, "www.example.com", "/en/"),
    (url_rules.BLOCK, "net", "/es/"),
    (url_rules.BLOCK, "net", "/fr/"),
]


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(
        f"{str(folder).rstrip('/')}/{table_name}.parquet"
    )


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the sequence-packing tokenizer. `folder` defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every 50th embedding."""
    vectors = read_corpus_table(spark, folder, "embeddings").select(
        "vec_id",
        impact_search.to_fixed_point("embedding", EMBEDDING_SCALE).alias("vector"),
    )
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return impact_search.search(
        impact_search.build_index(vectors), query_vectors, NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space, then list the archived records."""
    archive_path = new_scratch_path(spark, "archives")
    warc.archive_pages(read_corpus_table(spark, folder, "pages"), archive_path)
    return warc.list_archived_pages(spark, archive_path)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, removed line count and quality filter result."""
    evaluated_df = quality.evaluate_quality(
        read_corpus_table(spark, folder, "documents")
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages = read_corpus_table(spark, folder, "pages")
    verdicts_df = url_rules.apply_url_rules(
        pages, url_rules.create_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, excluding the site template."""
    extracted_df = main_text.extract_main_text(
        read_corpus_table(spark, folder, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def mixture_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and decision for the rebalanced corpus."""
    annotated_df = mixing.with_tokens_and_topic(
        read_corpus_table(spark, folder, "documents")
    )
    metadata_df = annotated_df.select("doc_id", "source", "lang", "topic", "n_tokens")
    return mixing.with_sampling_decision(materialize(metadata_df, "described"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with pattern span counts and digest."""
    pii_df = pii.find_personal_data(read_corpus_table(spark, folder, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and whether any of them restricts its use."""
    scanned_df = licenses.scan_licenses(read_corpus_table(spark, folder, "documents"))
    license_names = F.array_join(F.array_sort(F.array_distinct("matches.license")), ",")
    return scanned_df.select(
        "doc_id", "license", "dice", license_names.alias("licenses"), "restricted"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    pieces = tokens.tokenize_into_pieces(
        read_corpus_table(spark, folder, "documents"), get_tokenizer_path()
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
