"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    normalized = F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def lower_ascii(text: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(text, letters.upper(), letters)


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def with_temp_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row. `name` must not already be in use.

    Catalyst may inline a plain column into downstream filters and lambdas, which would rebuild an
    array derived from the full text for each of its elements. A generator prevents this inlining.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once. Like `with_temp_column`, but for lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_doc_columns() -> Column:
    """Pack all document columns into a passthrough struct, nulling `text` to avoid copying it."""
    return F.struct("*").withField("text", F.lit(None).cast("string"))


def unpack_doc_columns(df: DataFrame, packed_col: str, text: Column) -> DataFrame:
    """Restore exactly the columns packed by `pack_doc_columns`, using the given text."""
    return df.select(
        F.col(packed_col).withField("text", text).alias("document")
    ).select("document.*")
