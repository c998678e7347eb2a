"""Tests for license detection. The notices here are synthetic and do not license anything."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventkeep.llm import queries, queries_sql
from eventkeep.llm.license_rules import RULES, Rule
from eventkeep.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpora import (
    ODD_TEXTS,
    assert_columns_match_sql,
    documents,
    with_clashing_columns,
    write_documents,
)
from tests.support import get_physical_plan, collect_rows

EXPECTED_LABELS = {
    "Released under the MIT License.": ["mit"],
    "submit licenses; MİT license; cc by": [],
    "Licensed under the Apache\nLicense, Version 2.0": ["apache-2.0"],
    "CC BY-NC-SA 4.0, but the logo is cc_by": ["cc-by", "cc-by-nc-sa"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "This is not licensed under the MIT License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Compatible with the GNU General Public License, version 2": [],
    "free and unencumbered software released into the public domain": ["unlicense"],
    "Tous droits réservés. Alle Rechte vorbehalten.": ["all-rights-reserved"],
    "cc by " * 5000: ["cc-by"],
}


def reference_detections(text: str, rules: list[Rule]) -> list[tuple]:
    normalized = (
        " " + " ".join(re.findall(WORD_PATTERN, text.encode().lower().decode())) + " "
    )
    hits = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            index,
        )
        for index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(other: tuple, hit: tuple) -> bool:
        if rules[other[2]].priority != rules[hit[2]].priority:
            overlaps = other[0] < hit[1] and hit[0] < other[1]
            return overlaps and rules[other[2]].priority > rules[hit[2]].priority
        contains = other[0] <= hit[0] and hit[1] <= other[1]
        return contains and (other[:2] != hit[:2] or other[2] < hit[2])

    return sorted((*hit, any(suppresses(other, hit) for other in hits)) for hit in hits)


def test_detects_expected_labels(spark):
    scanned = scan_licenses(documents(spark, list(EXPECTED_LABELS)))
    assert collect_rows(scanned, "doc_id", "labels") == list(
        enumerate(EXPECTED_LABELS.values())
    )
    assert scanned.where(
        (F.size("labels") > 0) != F.col("score").between(0.5, 1)
    ).isEmpty()


def test_suppression_matches_brute_force(spark):
    rng = random.Random(0)
    patterns = ["a", "a b", "a b", "b c", "a b c", "c(?: [ab])+", "b b", "[ab] c a"]
    keywords = ["a", "a", "b", "c", "b", "c", "b", "c"]
    rules = [
        Rule(f"l{n}", 1 + n % 3, keywords[n % 8], patterns[n % 8]) for n in range(16)
    ]
    texts = [" ".join(rng.choices("abcx", k=12)) for _ in range(300)]
    for row in scan_licenses(documents(spark, texts), rules).collect():
        actual = [(x.start, x.end, x.rule, x.suppressed) for x in row.detections]
        assert actual == reference_detections(texts[row.doc_id], rules)


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) >= 200
    for rule in RULES:

        @settings(max_examples=12)
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(match.split(" ")) & set(rule.keywords.split()), rule

        assert_contains_keyword()


def test_patterns_match_identically_in_spark_and_python(spark):
    all_rules_text = " ".join(f"{rule.keywords} {rule.pattern}" for rule in RULES)
    (row,) = scan_licenses(documents(spark, [all_rules_text])).collect()
    actual = [(x.start, x.end, x.rule, x.suppressed) for x in row.detections]
    assert len(actual) > 200 and actual == reference_detections(all_rules_text, RULES)


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_documents(tmp_path, [*ODD_TEXTS, *EXPECTED_LABELS]),
    ):
        report = queries.license_report(spark, data_dir)
        assert not re.search(
            "Python|Arrow|Pandas|Join|from_json", get_physical_plan(report)
        )
        assert get_physical_plan(report).count("translate(") == 1
        assert_columns_match_sql(report, queries_sql.COMMON_LICENSE_MENTIONS, data_dir)
        for base_labels, labels in collect_rows(report, "base_labels", "labels"):
            assert set(base_labels.split(",")) <= {"", *labels.split(",")}


def test_preserves_duplicate_and_null_id_rows(spark):
    docs = with_clashing_columns(
        documents(spark, [None, "", "MIT License, MIT License"])
    )
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    scanned = scan_licenses(docs).select("n_words", F.col("detections.start"))
    assert collect_rows(scanned) == [(0, [])] * 6 + [(4, [0, 2])] * 3
    assert scan_licenses(docs.limit(0)).isEmpty()
