"""Rule-based quality filter as a short-circuit cascade, in DataFrame functions only.

Each rule rejects a document by one measure of its text.  A sample shows what
each rule costs and how much it rejects; the rules then run in order of
rejections per cost, and a document that one rule rejects is spared the rest.
The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import add_columns, free_name, hash_sample, read_table, stored

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = "[ \\t-\\r]+"
#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A name and a condition over the text and its measures; where it holds, the document is rejected."""

    name: str
    rejects: Column


def split_words(text: Column) -> Column:
    """Array of the text's words; empty for a text without any."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN))


def count_symbols(text: Column) -> Column:
    """How many code points of the text are among SYMBOLS."""
    return F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return _with(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def _with(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_in_repeated_runs(words: Column, width: int = 3) -> Column:
    """Words that belong to a run of `width` words found at least twice in the text.

    Runs are compared by hash.  Most texts repeat none, which a hash set shows
    in one pass; only the others are sorted to find where their repeats stand.
    """

    def covered(runs: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(runs) - 1)
        by_hash = F.sort_array(F.arrays_zip(runs.alias("run"), places.alias("place")))

        def repeats(rows: Column) -> Column:
            found = F.filter(rows, lambda row, i: (F.get(rows, i - 1)["run"] == row["run"]) | (F.get(rows, i + 1)["run"] == row["run"]))
            return F.sort_array(F.transform(found, lambda row: row["place"]))

        def length(starts: Column) -> Column:
            steps = F.transform(starts, lambda start, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - start, F.lit(width))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

        return _with(_with(by_hash, repeats), length)

    shifted = [F.slice(words, i + 1, F.greatest(F.size(words) - (width - 1), F.lit(0))).alias(f"w{i}") for i in range(width)]
    runs = F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run))
    count = _with(runs, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0).cast("long")).otherwise(covered(own)))
    return F.when(F.size(words) < width, F.lit(0).cast("long")).otherwise(count)


def measure(docs: DataFrame) -> DataFrame:
    """Add the measures of each text that the rules use; a missing text has no words and no lines.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.  Columns of
    the same names give way.
    """
    text, words = free_name(docs, "whole_text"), free_name(docs, "all_words")
    split = docs.withColumn(text, F.coalesce("text", F.lit(""))).withColumn(words, split_words(F.col(text)))
    measures = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": count_symbols(F.col(text)),
        "n_dup_lines": repeated_lines(F.col(text)),
        "n_repeat_words": words_in_repeated_runs(F.col(words)),
    }
    return add_columns(split, measures).drop(text, words)


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def standard_rules() -> list[Rule]:
    """Rules against symbol noise, tables, repeated lines, odd word lengths and shouting."""
    capitals = F.char_length(F.regexp_replace("text", "[^\\p{Lu}]+", ""))
    return [
        Rule("too_short_or_repetitive", base_failed()),
        Rule("symbols", 100 * F.col("n_symbols") > 30 * F.col("n_words")),
        Rule("repeated_lines", (F.col("n_dup_lines") >= 3) & (100 * F.col("n_dup_lines") > 30 * F.size(F.split("text", "\n")))),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
        Rule("shouting", 100 * capitals > 40 * F.col("word_chars")),
    ]


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejections per second on a measured sample, best first.

    A rule's cost is the time to apply it beyond the time to read the sample.
    """

    def seconds(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    seconds(F.col("text").isNull())  # the first job also starts the executors
    reading, _ = seconds(F.col("text").isNull())
    gains = []
    for rule in rules:
        cost, rejected = seconds(F.coalesce(rule.rejects, F.lit(False)))
        gains.append(rejected / max(cost - reading, 1e-3))
    return [rule for _, _, rule in sorted(zip([-gain for gain in gains], range(len(rules)), rules, strict=True), key=lambda row: row[:2])]


def apply_rules(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `rejected_by`, the first rule in order that rejects a document, and `kept`, whether none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, rule.name).otherwise(verdict)
    name = free_name(measured, "verdict")
    judged = measured.withColumn(name, verdict)
    return add_columns(judged, {"rejected_by": F.col(name), "kept": F.col(name).isNull()}).drop(name)


def filter_documents(docs: DataFrame, rules: list[Rule] | None = None, sample_docs: int = 1000) -> DataFrame:
    """Measure all documents and judge them by the rules, in the order that a sample of them favours."""
    rules = standard_rules() if rules is None else rules
    sample = stored(measure(hash_sample(docs.select("doc_id", "text"), "doc_id", sample_docs)))
    return apply_rules(measure(docs), order_rules(sample, rules))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of the `documents` table."""
    judged = filter_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, base_failed().alias("base_failed"), "kept")
