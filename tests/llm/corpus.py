"""Synthetic text and reference implementations shared by the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases: null or blank text, irregular whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "  it's   spaced\n\n \noddly, isn't it.\r\n",
    "no break  space  em \x1cfile \x85next 　wide",
    "ÉCOLE école İstanbul ΟΔΟΣ Straße é ́mark",
    "日本語のテキスト 😀😀 👩‍👩‍👧 \x00nul",
    "<|endoftext|> a ^ b ^^ 3.14, 1,000 e.g.,x",
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with twelve words per line. Different seeds share no long passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang, source])`` tuples."""
    records = [
        (
            doc_id,
            text,
            *(metadata or ("en", "web")),
            None if text is None else len(text),
        )
        for doc_id, text, *metadata in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns set to their own name, plus map and timestamp columns to test passthrough."""
    edge_case_columns = {
        "tags": F.expr("map('a', array(1))"),
        "seen": F.expr("timestamp_seconds(86400)"),
    }
    return df.withColumns({name: F.lit(name) for name in names} | edge_case_columns)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
