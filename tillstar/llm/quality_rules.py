"""Rules that reject low-quality texts, applied as a short-circuit cascade.

All of it is native column expressions. Before the cascade runs, a sample
shows how long each rule takes and how many texts it rejects; rules are then
tried in the order of texts rejected per second, and a text that one rule
rejects is not shown to the next. The order changes the running time only.

Words are ``[^\\x20\\x09-\\x0D]+``; a null text has none. A text without words is
rejected as too short.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

_SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Texts on which the order of the rules is measured.
SAMPLE_ROWS = 2000


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACES), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def window_hashes(tokens: Column) -> Column:
    """A hash for each three-word window, by its start."""
    n = F.greatest(F.size(tokens) - 2, F.lit(0))
    windows = F.arrays_zip(F.slice(tokens, 1, n), F.slice(tokens, 2, n), F.slice(tokens, 3, n))
    return F.transform(windows, lambda w: F.xxhash64(w))


def words_in_repeats(hashes: Column) -> Column:
    """Number of words that lie in a window found twice or more, given :func:`window_hashes`.

    Most texts repeat no window, and for them the count ends at that.
    """
    order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    twice = once(order, lambda o: F.filter(
        o, lambda w, i: (w["hash"] == F.get(o, i - 1)["hash"]) | (w["hash"] == F.get(o, i + 1)["hash"])))
    starts = F.sort_array(F.transform(twice, lambda w: w["start"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda seen, start: F.struct((seen["n"] + F.least(F.lit(3), start - seen["last"])).alias("n"), start.alias("last")),
        lambda seen: seen["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of each row with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", "text", words(text).alias("_words")).withColumn("_windows", window_hashes(F.col("_words")))
    found = {
        "n_words": F.size("_words"), "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)), "n_dup_lines": repeated_lines(text),
        "n_repeat_words": words_in_repeats(F.col("_windows")),
    }
    return counted.select("doc_id", "text", *[c.cast("long").alias(n) for n, c in found.items()])


def is_short(n_words: Column) -> Column:
    return n_words < 50


def is_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words > 50 * n_words


def style_rules(text: Column, n_words: Column, word_chars: Column) -> dict[str, Column]:
    """Rules on symbols, capitals and lines; each is true for the texts that it rejects.

    ``n_words`` and ``word_chars`` are the number of words and of their
    characters, so it makes no difference which white space parts the words,
    or how much of it.
    """
    text = F.coalesce(text, F.lit(""))
    return {
        "symbols": F.regexp_count(text, F.lit(SYMBOLS)) > 0.25 * n_words,
        "exclamations": F.regexp_count(text, F.lit("!!")) > 0.25 * n_words,
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}{3,}")) > 0.5 * n_words,
        "digits": F.regexp_count(text, F.lit(r"[0-9]")) > 0.3 * F.char_length(text),
        # The length that the text has with single spaces.
        "long words": word_chars + n_words - 1 > 40 * n_words,
        "repeated lines": repeated_lines(text) > 0.5 * F.size(F.split(text, "\n")),
    }


def base_rules(tokens: Column) -> dict[str, Column]:
    """Rules on length and on repeated three-word windows."""
    return {
        "short": is_short(F.size(tokens)),
        "repetitive": is_repetitive(F.size(tokens), once(window_hashes(tokens), words_in_repeats)),
    }


def cascade_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of ``rules`` by texts rejected per second, measured on ``sample``."""
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def rejected_by(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects a row; null for rows that all rules keep."""
    first, *rest = order
    verdict = F.when(rules[first], F.lit(first))
    for name in rest:
        verdict = verdict.when(rules[name], F.lit(name))
    return verdict


def style_verdict(docs: DataFrame) -> Column:
    """Name of the style rule that rejects a row of :func:`measure`; null for rows that all of them keep."""
    rules = style_rules(F.col("text"), F.col("n_words"), F.col("word_chars"))
    sample = measure(docs.select("doc_id", "text").limit(SAMPLE_ROWS)).select("text", "n_words", "word_chars")
    return rejected_by(rules, cascade_order(stored(sample, "rule-sample"), rules))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, all columns as they were.

    Each text is split into words once, for all rules.
    """
    text = F.col("text")

    def rules(tokens: Column) -> dict[str, Column]:
        return base_rules(tokens) | style_rules(text, F.size(tokens), F.char_length(F.array_join(tokens, "")))

    tokens = words(F.coalesce(text, F.lit("")))
    sample = stored(docs.select("text").limit(SAMPLE_ROWS).select("text", tokens.alias("words")), "rule-sample")
    order = cascade_order(sample, rules(F.col("words")))
    return docs.filter(once(tokens, lambda w: rejected_by(rules(w), order).isNull()))
