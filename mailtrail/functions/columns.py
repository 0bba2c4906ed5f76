"""Small general-purpose column helpers."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_matching_label(
    cases: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none is."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def translate(column: Column | str, mapping: Mapping) -> Column:
    """Map column values through a small static lookup. Unmapped values become null."""
    return F.coalesce(
        *(F.when(F.equal_null(column, F.lit(k)), v) for k, v in mapping.items())
    )


def extract_uuids(text: Column | str) -> Column:
    """Extract the distinct UUID-formatted substrings of any version, in lowercase."""
    pattern = F.lit("[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
    return F.array_distinct(F.regexp_extract_all(F.lower(text), pattern, 0))


def holds(condition: Column | str) -> Column:
    """Coalesce a null condition to false, so that it and its negation cover every row."""
    return F.coalesce(condition, F.lit(False))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    condition = F.lit(True)
    for name in col_names:
        condition &= F.col(name).isNotNull()
    return condition


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_outcomes(outcomes: Iterable[str], column: str = "outcome") -> list[Column]:
    """Return one row-count aggregate per outcome, aliased to the outcome name."""
    return [F.count_if(F.col(column) == outcome).alias(outcome) for outcome in outcomes]


def explode_rows(col_names: Sequence[str], *rows: Sequence) -> Column:
    """Build a generator that expands each input row into the given rows of columns or literals."""
    structs = [
        F.struct(*(F.lit(v).alias(name) for name, v in zip(col_names, row)))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows that match the condition, and flag those rows as `changed`."""
    updates = {
        name: F.when(condition, new).otherwise(F.col(name))
        for name, new in values.items()
    }
    return df.withColumns({**updates, "changed": holds(condition)})


def preserve_stored_values(
    df: DataFrame,
    stored_df: DataFrame,
    join_keys: list[str],
    col_names: Sequence[str],
    condition: Column,
) -> DataFrame:
    """Overwrite `col_names` with their values from `stored_df` in rows that match the condition.

    The condition can reference those values through the `stored` struct column.
    """
    joined_df = df.join(
        stored_df.select(*join_keys, F.struct(*col_names).alias("stored")),
        join_keys,
        "left",
    )
    stored_values = {name: F.col("stored")[name] for name in col_names}
    return update_where(joined_df, condition, stored_values).select(*df.columns)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark pushes a filter through a projection by inlining the projected expression, which would
    re-parse a body for every predicate on it. Such filters are not pushed through a generator, so
    a single-row generator serves as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
