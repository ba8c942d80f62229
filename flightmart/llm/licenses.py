"""Licence detection in documents using the Dice coefficient of word bigrams.

The scan is a single expression of built-in functions, with no shuffle and no Python on executors.
Most texts are never tokenized, as a regex prefilter skips those without the bigrams a match needs.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.columns import let, null_as_empty, word_ngrams
from flightmart.llm.license_templates import TEMPLATES
from flightmart.operators.frames import literal_table

MIN_DICE = 0.8

# Splits text into segments after each line and sentence, without dropping any characters.
_SEGMENT_BOUNDARY_PATTERN = r"(?<=\n|[.!?]\s)"
_WORD, _GAP = r"[\p{L}\p{N}]+", r"[^\p{L}\p{N}]++"
# Prevents rounding errors from pruning a template that lies exactly on a bound.
_ROUNDING_TOLERANCE = 1e-9

# A span of segments. ``known`` holds its bigrams that occur in a template, ``other`` the rest.
_SPAN_TYPE = "struct<first: int, known: array<string>, other: array<string>>"
_MATCH_TYPE = (
    "struct<minus_dice: double, license: int, first: int, last: int, template: int,"
    " shared: array<string>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add or replace ``licenses``: each ``license`` found, with its best ``dice`` and ``passage``.

    Every span of consecutive lines or sentences, from a single one to the whole text, is matched to
    the most similar template that reaches ``min_dice``, if any. Ties are broken by licence name,
    and the array is sorted the same way. It is empty for null or empty text. Each row is scanned
    independently.

    Part of one licence often resembles another, so a match is dropped if all the bigrams it shares
    with its template also occur in a template that matches the document better.

    Args:
        templates: Pairs of licence name and template text. Each text needs at least two words.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The Dice coefficient must be above 0 and at most 1.")
    names = sorted({name for name, _ in templates})
    template_bigrams = _template_bigrams(documents.sparkSession, templates)
    # To reach min_dice, the overlap must cover this fraction of each set, which bounds their sizes.
    min_overlap = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
    prefilter_regex = _build_bigram_regex(
        bigram
        for _, bigrams in template_bigrams
        for bigram in _select_prefilter_bigrams(bigrams, min_overlap)
    )
    template_array = _templates_literal(
        [(names.index(name), bigrams) for name, bigrams in template_bigrams]
    )

    def format_match(match: Column) -> Column:
        span = F.slice(segments, match.first + 1, match.last - match.first + 1)
        passage = F.regexp_replace(F.array_join(span, ""), r"\s\z", "")
        name = F.lit(names)[match.license].alias("license")
        return F.struct(
            name, (-match.minus_dice).alias("dice"), passage.alias("passage")
        )

    text = null_as_empty("text")
    segments = F.split(text, _SEGMENT_BOUNDARY_PATTERN)
    matches = let(
        _segment_bigrams(segments),
        lambda bigrams: _matches(bigrams, template_array, min_dice, min_overlap),
    )
    licenses = F.transform(
        let(matches, lambda ranked: _deduplicate_matches(ranked, "license")),
        format_match,
    )
    is_candidate = _normalise_text(text).rlike(prefilter_regex)
    return documents.withColumn(
        "licenses", F.when(is_candidate, licenses).otherwise(F.array())
    )


def normalised_words(text: Column) -> Column:
    """Extract lowercase alphanumeric words, normalising "licence" to "license"."""
    return F.regexp_extract_all(_normalise_text(text), F.lit(_WORD), 0)


def _normalise_text(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _bigrams(text: Column) -> Column:
    return let(
        normalised_words(text), lambda words: F.array_distinct(word_ngrams(words, 2))
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, list[str]]]:
    """Extract template bigrams using the same normalisation expression as for documents."""
    templates_df = literal_table(
        spark, {"license": "string", "text": "string"}, templates
    )
    rows = templates_df.select("license", _bigrams(null_as_empty("text"))).collect()
    if not rows or not all(bigrams for _, bigrams in rows):
        raise ValueError(
            "Give at least one template, and none of fewer than two words."
        )
    return rows


def _select_prefilter_bigrams(bigrams: list[str], min_overlap: float) -> list[str]:
    """Select bigrams such that every passage matching the template contains at least one.

    A match can omit only a limited number of bigrams, so it must overlap any larger subset. The
    longest bigrams are chosen because they tend to be rare.
    """
    max_missing = len(bigrams) - ceil(min_overlap * len(bigrams))
    return sorted(bigrams, key=len, reverse=True)[: max_missing + 1]


def _build_bigram_regex(bigrams: Iterable[str]) -> str:
    """Build a regex that matches any normalised text containing one of the bigrams.

    Alternatives are grouped by first letter so that only a few are tried at the start of a word.
    """
    branches = (
        f"{initial}(?:{'|'.join(bigram[1:].replace(' ', _GAP) for bigram in group)})"
        for initial, group in groupby(
            sorted(set(bigrams)), key=lambda bigram: bigram[0]
        )
    )
    return f"(?<![a-z0-9])(?:{'|'.join(branches)})"


def _templates_literal(templates: list[tuple[int, list[str]]]) -> Column:
    """Build an array literal of licence indices and bigrams. Bigrams never need escaping."""
    structs = (
        f"named_struct('license', {license_index}, 'bigrams', split('{','.join(bigrams)}', ','))"
        for license_index, bigrams in templates
    )
    return F.expr(f"array({', '.join(structs)})")


def _segment_bigrams(segments: Column) -> Column:
    """Return the index (``place``) and bigrams of each segment that contains words.

    ``own`` holds the bigrams within the segment. ``adds`` holds those it contributes when extending
    a span, including the bigram across the boundary with the previous segment.
    """

    def with_words(segment: Column, index: Column) -> Column:
        return F.struct(index.alias("place"), normalised_words(segment).alias("words"))

    def with_bigrams(segment: Column, previous: Column) -> Column:
        boundary_bigram = F.array(
            F.concat_ws(" ", F.element_at(previous.words, -1), segment.words[0])
        )
        return let(
            word_ngrams(segment.words, 2),
            lambda bigrams: _struct(
                place=segment.place,
                own=bigrams,
                adds=F.concat(boundary_bigram, bigrams),
            ),
        )

    def extract_bigrams(tokenized: Column) -> Column:
        return F.transform(
            tokenized, lambda segment, i: with_bigrams(segment, F.get(tokenized, i - 1))
        )

    tokenized = F.filter(
        F.transform(segments, with_words), lambda segment: F.size(segment.words) > 0
    )
    return let(tokenized, extract_bigrams)


def _matches(
    segments: Column, template_array: Column, min_dice: float, min_overlap: float
) -> Column:
    """Rank a text's matches, scoring only templates that overlap enough with the whole text."""

    def select_candidates(templates: Column) -> Column:
        def filter_by_overlap(known_bigrams: Column) -> Column:
            def has_min_overlap(template: Column) -> Column:
                n_shared = F.size(F.array_intersect(known_bigrams, template.bigrams))
                return n_shared >= F.size(template.bigrams) * min_overlap

            return F.filter(templates, has_min_overlap)

        return let(
            F.array_intersect(F.flatten(segments.adds), F.flatten(templates.bigrams)),
            filter_by_overlap,
        )

    def rank_matches(templates: Column) -> Column:
        matches = F.sort_array(
            _find_matching_spans(segments, templates, min_dice, min_overlap)
        )
        filtered = let(
            matches, lambda ranked: _drop_subsumed_matches(ranked, templates)
        )
        return F.when(F.size(templates) > 0, filtered).otherwise(
            _empty_array(_MATCH_TYPE)
        )

    return let(let(template_array, select_candidates), rank_matches)


def _find_matching_spans(
    segments: Column, templates: Column, min_dice: float, min_overlap: float
) -> Column:
    """Score all spans of segments in a single pass, tracking only those that could still match.

    A span is pruned once it has more non-template bigrams than the largest template allows. Spans
    ending at the same segment are nested, so equal bigram counts imply equal bigram sets and only
    the shortest is kept. The templates thus bound the number of active spans, however repetitive
    the text is.
    """

    def update_state(state: Column, segment: Column) -> Column:
        def build_span(bigrams: Column) -> Column:
            return let(
                F.array_intersect(state.wording, bigrams),
                lambda known: _struct(
                    first=segment.place,
                    known=known,
                    other=F.array_except(bigrams, known),
                ),
            )

        def extend_spans(extension: Column) -> Column:
            return F.transform(
                state.runs,
                lambda span: _struct(
                    first=span.first,
                    known=F.array_union(span.known, extension.known),
                    other=F.array_union(span.other, extension.other),
                ),
            )

        def prune_spans(spans: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                is_distinct = (i == F.size(spans) - 1) | (
                    _bigram_count(span) > _bigram_count(F.get(spans, i + 1))
                )
                return (F.size(span.other) <= state.most_other) & is_distinct

            return F.filter(spans, should_keep)

        def is_new_match(match: Column) -> Column:
            def dominates(seen: Column) -> Column:
                same_overlap = (seen.template == match.template) & (
                    seen.shared == match.shared
                )
                return (seen.minus_dice <= match.minus_dice) & same_overlap

            return (-match.minus_dice >= min_dice) & ~F.exists(state.matches, dominates)

        def score_spans(spans: Column) -> Column:
            candidates = F.filter(
                spans,
                lambda span: F.size(span.known) >= _bigram_count(span) * min_overlap,
            )
            best_matches = F.transform(
                candidates,
                lambda span: _best_template_match(
                    span, segment, templates, min_overlap
                ),
            )
            matches = F.concat(state.matches, F.filter(best_matches, is_new_match))
            return state.withField("runs", spans).withField("matches", matches)

        spans = F.concat(
            let(build_span(segment.adds), extend_spans),
            F.array(build_span(segment.own)),
        )
        return let(let(spans, prune_spans), score_spans)

    max_template_size = F.array_max(
        F.transform(templates, lambda template: F.size(template.bigrams))
    )
    initial_state = _struct(
        wording=F.array_distinct(F.flatten(templates.bigrams)),
        most_other=max_template_size / min_overlap - max_template_size,
        runs=_empty_array(_SPAN_TYPE),
        matches=_empty_array(_MATCH_TYPE),
    )
    return F.aggregate(segments, initial_state, update_state).matches


def _best_template_match(
    span: Column, last_segment: Column, templates: Column, min_overlap: float
) -> Column:
    """Return the best match among templates of a compatible size, or null if there are none."""

    def score_template(template: Column, index: Column) -> Column:
        def build_match(shared: Column) -> Column:
            return _struct(
                minus_dice=-2 * F.size(shared) / (_bigram_count(span) + size),
                license=template.license,
                first=span.first,
                last=last_segment.place,
                template=index,
                shared=shared,
            )

        size = F.size(template.bigrams)
        size_in_range = size.between(
            _bigram_count(span) * min_overlap, _bigram_count(span) / min_overlap
        )
        return F.when(
            size_in_range,
            let(F.array_intersect(template.bigrams, span.known), build_match),
        )

    return F.array_min(F.transform(templates, score_template))


def _drop_subsumed_matches(matches: Column, templates: Column) -> Column:
    """Drop ranked matches whose shared bigrams all occur in a better-matching template."""

    def subsumes(other: Column, match: Column) -> Column:
        uncovered = F.array_except(match.shared, templates[other.template].bigrams)
        return (other.minus_dice < match.minus_dice) & (F.size(uncovered) == 0)

    def drop_subsumed_by(best_matches: Column) -> Column:
        return F.filter(
            matches,
            lambda match: ~F.exists(best_matches, lambda other: subsumes(other, match)),
        )

    return let(_deduplicate_matches(matches, "template"), drop_subsumed_by)


def _deduplicate_matches(matches: Column, key_field: str) -> Column:
    def get_first_match(key: Column) -> Column:
        return F.filter(matches, lambda match: match[key_field] == key)[0]

    return F.transform(F.array_distinct(matches[key_field]), get_first_match)


def _bigram_count(span: Column) -> Column:
    return F.size(span.known) + F.size(span.other)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")
