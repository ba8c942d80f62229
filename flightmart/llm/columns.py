"""Column expressions and aliasing helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(null_as_empty(text), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise re-evaluate it for every element processed by a lambda in ``body``.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_size`` array elements."""
    starts = F.slice(items, 1, F.greatest(F.size(items) - (window_size - 1), F.lit(0)))
    return F.transform(
        starts, lambda _, start: func(F.slice(items, start + 1, window_size))
    )


def word_ngrams(tokens: Column, n: int) -> Column:
    """Build space-separated n-grams from an array of words."""
    return map_sliding_windows(tokens, n, lambda window: F.concat_ws(" ", window))


def alias_passthrough_columns(df: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except ``required_cols`` to avoid collisions with intermediate columns."""
    indexed_cols = enumerate(df.columns)
    return df.toDF(
        *(
            name if name in required_cols else f"aside_{index}"
            for index, name in indexed_cols
        )
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns` and append ``added_cols``.

    An added column replaces any original column with the same name.
    """
    existing_cols = set(df.columns)
    restored_cols = [
        F.col(alias if (alias := f"aside_{index}") in existing_cols else name).alias(
            name
        )
        for index, name in enumerate(original_df.columns)
        if name.lower() not in added_cols
    ]
    return df.select(*restored_cols, *added_cols)
