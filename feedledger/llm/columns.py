"""Column expressions and joins shared by the text operators."""

import string
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.operators.groups import skew_aware_join

# Words are sequences of digits, ASCII letters and non-ASCII characters. Java matches an explicitly enumerated
# character class with a bit set, which is about twice as fast as matching ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
SEPARATOR = f"[{_SEPARATORS}]"
WORD_CHARACTER = f"[^{_SEPARATORS}]"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null key for joining results to documents. It distinguishes different texts with the same id."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def fold_index(n_folds: int) -> Column:
    """Assign a zero-based fold from the CRC-32 of the id as a string. Null ids hash as empty strings, to fold 0."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
        % n_folds
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced for every array element."""
    return F.transform(F.array(value), func)[0]


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of a struct as top-level columns."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to the documents on its ``row`` key. Unmatched documents get nulls."""
    join_key = temp_column_name()
    struct_col = temp_column_name()
    result_cols = results.drop("row").columns
    nested_results = results.select(
        F.col("row").alias(join_key), F.struct(*result_cols).alias(struct_col)
    )
    return expand_struct(
        skew_aware_join(
            docs.withColumn(join_key, row_key()), nested_results, [join_key]
        ),
        F.col(struct_col),
        result_cols,
    ).drop(join_key, struct_col)
