"""License scanning with ordered signature rules, using only built-in Spark functions.

Each text is tokenized once. A rule's regular expression runs only on texts that contain one of its
keywords, so most texts skip every rule. Only match positions are shuffled, and window functions
resolve overlapping matches.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.text import ascii_lower
from eventkeep.llm.license_rules import CONFIDENCE, RULES, Rule

# Lowercase letters, digits and all non-ASCII characters.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_TEXT_KEY = ["doc_id", "text_hash"]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan ``docs`` for licenses and return one row per input row.

    The output columns are ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    Each detection holds a zero-based word span (``start`` inclusive, ``end`` exclusive), the index
    of the matching ``rule``, its ``label`` and ``priority``, and a ``suppressed`` flag. A detection
    is suppressed if it overlaps one of higher priority or is contained in one of equal priority. If
    span and priority are both equal, the earlier rule takes precedence. ``labels`` holds the
    sorted, distinct labels of the unsuppressed detections, and ``score`` is their highest
    confidence, or 0 if there are none.

    Null text is treated as empty. Duplicate rows are preserved, and other columns are ignored.
    """
    detection = F.struct("start", "end", "rule", "label", "priority", "suppressed")
    is_unsuppressed = ~F.col("suppressed")
    confidence = F.create_map(
        *(F.lit(x) for entry in CONFIDENCE.items() for x in entry)
    )
    return (
        _with_suppression(
            _detect_licenses(docs, rules), sorted({rule.priority for rule in rules})
        )
        .groupBy(*_TEXT_KEY, "n_words", "copies")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("rule").isNotNull(), detection))),
            F.sort_array(F.collect_set(F.when(is_unsuppressed, F.col("label")))),
            F.zeroifnull(F.max(F.when(is_unsuppressed, confidence[F.col("priority")]))),
        )
        .toDF(*_TEXT_KEY, "n_words", "copies", "detections", "labels", "score")
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("text_hash", "copies")
    )


def _detect_licenses(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match, plus a row with a null ``rule`` for each text with no matches."""
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0).alias("words"),
    )
    with_candidates = tokenized.select(
        *_TEXT_KEY,
        F.size("words").cast("bigint").alias("n_words"),
        F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("plain"),
        _get_candidate_rules(F.col("words"), rules).alias("rules"),
    )
    matches = F.flatten(
        F.transform(
            "rules", lambda index: _find_rule_matches(F.col("plain"), index, rules)
        )
    )
    match_rows = with_candidates.select(*_TEXT_KEY, "n_words", F.inline_outer(matches))

    running_window = Window.partitionBy(*_TEXT_KEY, "rule").orderBy("number")
    return (
        match_rows.groupBy(*match_rows.columns)
        .agg(F.count("*").alias("copies"))
        .repartition(*_TEXT_KEY)
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "label",
            _constant_literal([x.label for x in rules], "array<string>")[F.col("rule")],
        )
        .withColumn(
            "priority",
            _constant_literal([x.priority for x in rules], "array<int>")[F.col("rule")],
        )
    )


def _get_candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the indices of the rules with at least one keyword in ``words``."""
    rules_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        for keyword in rule.keywords.split():
            rules_by_keyword[keyword].append(index)
    matched_keywords = F.array_intersect(
        words, _constant_literal(list(rules_by_keyword), "array<string>")
    )
    rule_map = _constant_literal(rules_by_keyword, "map<string, array<int>>")
    return F.array_distinct(
        F.flatten(F.transform(matched_keywords, lambda keyword: rule_map[keyword]))
    )


def _find_rule_matches(
    normalised_text: Column, rule_index: Column, rules: Sequence[Rule]
) -> Column:
    """Return a rule's matches with their ``length`` and ``gap`` from the previous one, in words."""

    def count_words(segment: Column) -> Column:
        # Every word is preceded by exactly one space, so count the spaces.
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        word_counts = (
            count_words(pair[name]).alias(name) for name in ("gap", "length")
        )
        return F.struct(
            rule_index.alias("rule"), match_index.alias("number"), *word_counts
        )

    pattern = _constant_literal(
        [f" (?:{x.pattern})(?= )" for x in rules], "array<string>"
    )[rule_index]
    segment_pairs = F.zip_with(
        F.split(normalised_text, pattern),
        F.regexp_extract_all(normalised_text, pattern, 0),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("length")),
    )
    return F.transform(
        F.filter(segment_pairs, lambda pair: pair["length"].isNotNull()),
        build_match_struct,
    )


def _with_suppression(detections: DataFrame, priorities: Sequence[int]) -> DataFrame:
    """Flag ``suppressed`` detections using running min/max span bounds, one pass per direction."""
    priority = F.col("priority")
    start = F.col("start")
    end = F.col("end")
    preceding_window = Window.partitionBy(*_TEXT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_window.orderBy(start, end.desc(), "rule")
    backward_window = preceding_window.orderBy(start.desc(), end, F.desc("rule"))
    is_suppressed = F.lit(False)
    for level in priorities:
        is_overridden = (
            (F.max(F.when(priority == level, end)).over(forward_window) >= end)
            | (F.max(F.when(priority > level, end)).over(forward_window) > start)
            | (F.min(F.when(priority > level, start)).over(backward_window) < end)
        )
        is_suppressed |= (priority == level) & is_overridden
    return detections.withColumn("suppressed", F.coalesce(is_suppressed, F.lit(False)))


def _constant_literal(value: list | dict, schema: str) -> Column:
    """Pass ``value`` to the JVM as a single JSON literal that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), schema)
