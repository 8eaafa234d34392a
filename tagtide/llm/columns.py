"""Column helpers that use only built-in Spark functions."""

import string
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    transform,
    translate,
    unhex,
)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add fields of `struct_col` as top-level columns, evaluating the struct once per row.

    The struct is wrapped in a generator to block predicate pushdown. Otherwise, a filter on the new
    columns would re-evaluate it for every field it references.
    """
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, explode(array(struct_col)))
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return a text's 32-byte SHA-256 digest for use as a join key, treating null as empty."""
    return unhex(sha2(null_to_empty(text), 256))
