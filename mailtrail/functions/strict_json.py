"""Strict JSON parsing with the variant type, which unlike `from_json` distinguishes 0 from "0"."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.columns import evaluate_once, holds

# String representations of false and numeric zero.
_FALSY_LITERALS = ["false", "0", "0.0", "-0.0"]


def with_parsed_json(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse `text` into a variant column that is null unless the text is exactly one JSON value.

    `try_parse_json` stops after the first value and ignores trailing content. To detect this in a
    single parse, the text is wrapped in an array as `[text, checksum]`: the checksum is the second
    element only if the text was exactly one value.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == checksum
    value = F.when(is_single_value, F.try_variant_get(output_col, "$[0]", "variant"))
    return evaluate_once(
        df.withColumn(output_col, F.try_parse_json(wrapped_json)), **{output_col: value}
    )


@dataclass(frozen=True)
class Json:
    """JSON path accessor for a variant column, e.g. `Json("payload")["data"]["to"][0].string`."""

    column: str | Column
    path: str = "$"

    def __getitem__(self, step: str | int) -> "Json":
        suffix = f"[{step}]" if isinstance(step, int) else f".{step}"
        return Json(self.column, self.path + suffix)

    @property
    def value(self) -> Column:
        """The variant at this path. A missing value is SQL null; a JSON null is not."""
        return F.try_variant_get(self.column, self.path, "variant")

    @property
    def text(self) -> Column:
        """The string content, or compact JSON for other types; null if missing or JSON null."""
        return F.try_variant_get(self.column, self.path, "string")

    @property
    def string(self) -> Column:
        """The string content, or null if the value is not a string."""
        return F.when(self.is_string, self.text)

    @property
    def elements(self) -> Column:
        """The array elements as variants, or null if the value is not an array."""
        return F.try_variant_get(self.column, self.path, "array<variant>")

    @property
    def is_string(self) -> Column:
        return holds(F.schema_of_variant(self.value) == "STRING")

    @property
    def is_present(self) -> Column:
        """Whether the value exists and is not JSON null."""
        return self.value.isNotNull() & ~F.is_variant_null(self.value)

    @property
    def filled_text(self) -> Column:
        """Like `text`, but treats the falsy values "", 0 and false as missing (null)."""
        text = self.text
        return F.when(
            (text != "") & (~text.isin(_FALSY_LITERALS) | self.is_string), text
        )
