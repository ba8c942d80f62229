"""Quality rules whose thresholds adapt to each language and source.

Two base rules reject what is too short or too repetitive anywhere. For the other signals, what is
normal differs: code has symbols, and German has long words. Their quartiles are therefore sketched
per language and source, and a document is rejected when it lies far outside those of its group.
Clean groups lose nothing, as they would if a fixed share were trimmed.

Everything here runs on built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm import quantile_sketch
from flightmart.llm.columns import (
    WORD_PATTERN,
    let,
    null_as_empty,
    restore_columns,
    alias_passthrough_columns,
    map_sliding_windows,
    word_ngrams,
    words,
)
from flightmart.operators.joins import lookup_join
from flightmart.runtime import written

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Tukey's "far out": this many interquartile ranges beyond a quartile.
IQR_MULTIPLIER = 3.0
# A group's sketch starts with this many documents at each quartile of the next wider group.
PRIOR_DOCUMENTS = 10
# Ratios of shorter texts are noisy, and get more slack by the square root of the shortfall.
STEADY_WORDS = 100

GROUP = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A non-negative SQL ratio of the counts, and how far past its fence is still harmless.

    The slack matters where nearly all documents agree, and the quartiles with them.
    """

    name: str
    ratio: str
    slack: float
    low_is_bad: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 1.0, low_is_bad=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.1),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.4),
    QualitySignal("capitals", "n_capitals / word_chars", 0.15),
    QualitySignal("non_letters", "n_non_letters / word_chars", 0.2),
)


def evaluate_quality(
    documents: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Return each row's counts, ``base_failed``, the ``failed_signals`` and whether it is ``kept``.

    A null text has no words and fails the base rules. A null language or source is a group like
    any other. Repeated rows are counted and returned as often as they occur. A value that lies
    exactly on a threshold passes.
    """
    return _evaluate_signals(
        add_quality_metrics(documents.select("doc_id", "text", *GROUP)).drop("text"),
        signals,
    )


def filter_quality(
    documents: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Keep the documents that :func:`judge_quality` keeps, with all their columns.

    The texts are stored beside their counts, so they need not be shuffled to meet their verdicts.
    Each row thus gets its own, even if its id is null or shared.
    """
    judged = _evaluate_signals(
        add_quality_metrics(alias_passthrough_columns(documents, "text", *GROUP)),
        signals,
    )
    return restore_columns(judged.filter("kept"), documents)


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the counts that the rules are made of, and ``base_failed``."""
    text = null_as_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = documents.withColumns({"words": words(text), "lines": lines})
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
    }
    measured = split.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return measured.drop("words", "lines").withColumn("base_failed", F.expr(failed))


def sketch_signals(
    counts: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Sketch each signal per group, over all documents that pass the base rules.

    The sketches of several batches may be stored, stacked and given to :func:`fences` together.
    """
    ratios = [
        F.expr(signal.ratio).cast("double").alias(signal.name) for signal in signals
    ]
    values = counts.filter("NOT base_failed").unpivot(
        list(GROUP), ratios, "signal", "value"
    )
    return quantile_sketch.sketch(values, ["signal", *GROUP], "value")


def fences(sketches: DataFrame) -> DataFrame:
    """Return for each group a map of ``fences``, from a signal to its ``low`` and ``high`` bound.

    Small groups lean on their language, and small languages on the corpus, so that a source with
    a handful of documents does not set its own standard.
    """
    sketches = written(sketches)
    shares = {"first": 0.25, "third": 0.75}
    group = ["signal"]
    quartiles = quantile_sketch.estimate_quantiles(sketches, group, shares)
    for narrower in GROUP:
        subgroups = sketches.select(*group, narrower).distinct()
        inherited = lookup_join(subgroups, quartiles, group, "inner", match_nulls=True)
        group = [*group, narrower]
        typical = inherited.withColumn("value", F.explode(F.array(*shares)))
        prior = quantile_sketch.sketch(typical, group, "value", PRIOR_DOCUMENTS)
        merged = sketches.select(*prior.columns).union(prior)
        quartiles = quantile_sketch.estimate_quantiles(merged, group, shares)
    reach = f"{IQR_MULTIPLIER} * (third - first)"
    entry = F.expr(
        f"struct(signal, struct(first - {reach} AS low, third + {reach} AS high))"
    )
    return quartiles.groupBy(*GROUP).agg(
        F.map_from_entries(F.collect_list(entry)).alias("fences")
    )


def apply_fences(
    counts: DataFrame,
    group_fences: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Join counts to the fences of their group. A group without fences has only the base rules."""
    joined = lookup_join(counts, group_fences, GROUP, match_nulls=True)
    failures = F.array(
        *(F.when(_is_outlier(signal), signal.name) for signal in signals)
    )
    failed = F.when(F.col("base_failed"), F.array()).otherwise(
        F.array_compact(failures)
    )
    judged = joined.withColumn("failed_signals", failed).drop("fences")
    return judged.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_signals) = 0")
    )


def _evaluate_signals(counts: DataFrame, signals: Sequence[QualitySignal]) -> DataFrame:
    stored = written(counts)
    return apply_fences(
        stored, written(fences(sketch_signals(stored, signals))), signals
    )


def _is_outlier(signal: QualitySignal) -> Column:
    value = F.expr(signal.ratio)
    fence = F.col("fences")[signal.name]
    slack = signal.slack * F.expr(f"sqrt(greatest(1, {STEADY_WORDS} / n_words))")
    too_high = value > fence.high + slack
    return too_high | (value < fence.low - slack) if signal.low_is_bad else too_high


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words in windows that occur twice or more.

    Distinct hashes prove that there are none, which spares most texts the exact comparison.
    """
    hashes = map_sliding_windows(text_words, REPEAT_WINDOW, F.xxhash64)
    may_repeat = F.size(F.array_distinct(hashes)) < F.size(text_words) - (
        REPEAT_WINDOW - 1
    )
    windows = F.transform(
        word_ngrams(text_words, REPEAT_WINDOW),
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    starts = let(F.sort_array(windows), _repeated_window_starts)
    return F.when(may_repeat, let(starts, _count_covered_words)).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    def equals_neighbour(item: Column, place: Column) -> Column:
        return item.window.isin(
            *(F.get(ordered, place + step).window for step in (-1, 1))
        )

    return F.sort_array(F.filter(ordered, equals_neighbour).start)


def _count_covered_words(starts: Column) -> Column:
    def newly_covered(start: Column, place: Column) -> Column:
        return F.least(start - F.get(starts, place - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, newly_covered), F.lit(0), lambda total, n: total + n
    )
