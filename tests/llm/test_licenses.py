"""Test license scanning against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from flightmart.llm.license_templates import TEMPLATES
from flightmart.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import final_plan


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))
    )


def reference_license_scan(text, templates, min_dice):
    boundaries = {
        0,
        len(text),
        *(match.end() for match in re.finditer(r"\n|(?<=[.!?])\s", text)),
    }
    matches = []
    for passage_bigrams in (
        bigrams(text[start:end]) for start, end in combinations(sorted(boundaries), 2)
    ):
        neg_dice, name, index = min(
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
                index,
            )
            for index, (name, template_bigrams) in enumerate(templates)
        )
        if -neg_dice >= min_dice:
            matches.append((name, -neg_dice, passage_bigrams, templates[index][1]))
    best_scores = {}
    for name, dice, passage_bigrams, template_bigrams in matches:
        if not any(
            other_dice > dice and passage_bigrams & template_bigrams <= other_bigrams
            for _, other_dice, _, other_bigrams in matches
        ):
            best_scores[name] = max(best_scores.get(name, 0), dice)
    return sorted(best_scores.items(), key=lambda item: (-item[1], item[0]))


def run_license_scan(spark, texts, **options):
    result = scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    return [
        [(match.license, match.dice) for match in row.licenses]
        for row in sorted(result)
    ]


def split_clauses(license_name):
    text = " ".join(
        next(text for name, text in TEMPLATES if name == license_name).split()
    )
    return re.split(r" (?=[123]\. |THIS SOFTWARE IS|You may obtain|http:|Unless)", text)


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(7)
    texts = []
    # Perturb the templates by dropping words and appending random ones.
    for seed, (_, text) in enumerate(TEMPLATES * 2):
        sampled_words = [word for word in text.split() if rng.random() > 0.08]
        noise = generate_text(seed, rng.randrange(len(sampled_words) // 2 + 1)).split()
        texts.append(
            f"{generate_text(seed, rng.choice([0, 30]))}\n{' '.join(sampled_words + noise)}"
        )
    templates = [(name, bigrams(text)) for name, text in TEMPLATES]
    expected = [reference_license_scan(text, templates, min_dice) for text in texts]
    assert 50 < sum(map(bool, expected)) < len(texts)
    assert run_license_scan(spark, texts, min_dice=min_dice) == expected


def test_detects_notices_and_wrapped_headers_but_ignores_mentions(spark):
    apache = next(text for name, text in TEMPLATES if name == "Apache-2.0")
    header = textwrap.indent(textwrap.fill(apache, 50), "# ")
    cases = {
        f"{generate_text(1, 20_000)}\nRELEASED under the MIT licence!": ["MIT"],
        f"# Made-up Authors\n#\n{header}\n\n{generate_text(2, 500)}": ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "Copyright a made-up firm. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "She studied at MIT and drove under the bridge without a license.": [],
    }
    assert [
        [name for name, _ in matches] for matches in run_license_scan(spark, cases)
    ] == list(cases.values())


def test_detects_license_spanning_paragraphs_lines_or_sentences_in_long_text(spark):
    assert len(split_clauses("BSD-3-Clause")) == 5
    cases = [
        (name, separator, separator.join(split_clauses(name)))
        for name in ("BSD-3-Clause", "BSD-2-Clause", "Apache-2.0")
        for separator in ("\n\n", "\n", " ", "\r\n#\r\n")
    ]
    texts = [
        separator.join([f"{generate_text(1, 900)}.", body, generate_text(2, 900)])
        for _, separator, body in cases
    ]
    result = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [row.licenses for row in result] == [
        [(name, 1.0, body)] for name, _, body in cases
    ]


def test_suppresses_subsumed_matches_but_keeps_adjacent_licenses(spark):
    gpl, bsd2, bsd3 = (
        "\n\n".join(split_clauses(n))
        for n in ("GPL-3.0", "BSD-2-Clause", "BSD-3-Clause")
    )
    cases = {
        textwrap.fill(gpl, 20): ["GPL-3.0"],
        f"{bsd3}\n\n{bsd2}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"Also released under the MIT License\n{bsd3}": ["BSD-3-Clause", "MIT"],
    }
    assert [
        [name for name, _ in matches] for matches in run_license_scan(spark, cases)
    ] == list(cases.values())


def test_detects_license_interleaved_with_repeated_lines(spark):
    body = ("\n" + "next page\n" * 2000).join(split_clauses("BSD-3-Clause"))
    [matches] = run_license_scan(
        spark, [f"{generate_text(1, 900)}\n{body}\n{generate_text(2, 900)}"]
    )
    assert [name for name, _ in matches] == ["BSD-3-Clause"]


def test_pruning_preserves_multiline_matches(spark):
    rng = random.Random(11)
    texts = []
    # Each synthetic text has two perturbed templates, surrounded by random words and line-wrapped.
    for seed, (_, text) in enumerate(TEMPLATES[:12] * 3):
        template_words = f"{text} {rng.choice(TEMPLATES)[1]}".split()
        perturbed_text = " ".join(
            word for word in template_words if rng.random() > 0.04
        )
        padded_text = (
            f"{generate_text(seed, 40)} {perturbed_text} {generate_text(seed + 1, 40)}"
        )
        texts.append(textwrap.fill(padded_text, rng.randrange(40, 90)))
    templates = [(name, bigrams(text)) for name, text in TEMPLATES]
    expected = [reference_license_scan(text, templates, 0.8) for text in texts]
    assert sum(map(bool, expected)) > 25
    assert run_license_scan(spark, texts) == expected


def test_threshold_and_size_bounds_are_inclusive_and_ties_break_by_name(spark):
    templates = [("b", "p q r s"), ("a", "p q r s"), ("c", "v w x")]
    matches = run_license_scan(
        spark, ["p q r", "v w x y", "v w x y z"], templates=templates
    )
    assert matches == [[("a", 0.8)], [("c", 0.8)], []]


def test_detects_notices_with_non_latin_scripts_punctuation_and_repetition(spark):
    templates = [("greek", "Άδεια χρήσης 2"), ("han", "𠮷田 著作権 所有")]
    texts = [
        "«ΆΔΕΙΑ» — ΧΡΉΣΗΣ_2",
        "😀𠮷田、著作権\u3000所有。",
        "άδεια χρήσης 2 " * 5000,
        "άδεια 2",
    ]
    matches = run_license_scan(spark, texts, templates=templates)
    assert matches == [[("greek", 1.0)], [("han", 1.0)], [("greek", 0.8)], []]


def test_edge_case_rows_have_no_license_and_plan_has_no_udf_or_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)]
    result = scan_licenses(
        with_clashing_columns(documents(spark, rows), "licenses", "bigrams")
    )
    assert [row.licenses for row in result.collect()] == [[]] * len(rows)
    assert not re.search("Python|Arrow|Exchange", final_plan(result))
    assert run_license_scan(spark, []) == []


def test_rejects_templates_without_bigrams(spark):
    with pytest.raises(ValueError, match="fewer than two words"):
        run_license_scan(spark, [], templates=[("short", "MIT")])
