"""String normalization for comparing manually entered labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Uppercase Spanish accented letters and their ASCII equivalents.
ACCENTED_LETTERS = "ÁÉÍÓÚÜÑ"
PLAIN_LETTERS = "AEIOUUN"


def strip(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` leaves tabs and no-break spaces."""
    # Fast path: most values start and end with visible ASCII, which is three times faster to check.
    is_trimmed = F.expr(
        f"{column} BETWEEN '!' AND '~' AND substr({column}, -1) BETWEEN '!' AND '~'"
    )
    return F.when(is_trimmed, F.col(column)).otherwise(
        F.btrim(column, F.lit(WHITE_SPACE))
    )


def normalize_label(column: str) -> Column:
    """Strip and uppercase a label, preserving accents."""
    return F.upper(strip(column))


def has_label(column: str, label: str) -> Column:
    """Return whether the normalized column equals the uppercase ``label``; false for null."""
    return normalize_label(column).eqNullSafe(label)


def fold_case_and_accents(text: Column | str) -> Column:
    """Uppercase and remove Spanish accents to emulate a case- and accent-insensitive collation."""
    return F.translate(F.upper(text), ACCENTED_LETTERS, PLAIN_LETTERS)


def plain_label(column: str) -> Column:
    """Canonicalize a label: strip whitespace, fold case and accents, and drop combining marks."""
    return F.regexp_replace(
        fold_case_and_accents(strip(column)), r"\p{InCombiningDiacriticalMarks}", ""
    )


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, matching a CSV round trip."""
    return F.nullif(text, F.lit(""))
