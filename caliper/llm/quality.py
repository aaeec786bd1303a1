"""Quality rules: a table of thresholds compiled into one projection.

All measures come from built-in functions, so a document is judged where it is read: no shuffle,
no Python. Texts that are null or blank have no words and fail the minimum length. Columns that
the input already has under a name used here are replaced.

Stop words are only asked of texts in a language that has a list here: texts mostly in Latin script,
unless the column ``lang`` names another language.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.llm.storage import let, words_of

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with at be this from or by an not "
    "der die das und den dem des von zu mit sich auf für ist im nicht ein eine als auch es "
    "le la les et du un une que est pour dans qui par sur pas au plus "
    "el los las de y en por con no su para se del al lo como"
).split()

STOP_WORD_LANGUAGES = "en eng english de deu ger german fr fra fre french es spa spanish".split()
"""Codes and names of the languages of ``STOP_WORDS``; regions such as in en-GB do not count."""

WINDOW = 5
"""Words in a window when repeated passages are sought."""


class Rule(NamedTuple):
    """Bounds of one measure; the rule holds for documents of at least ``from_words`` words."""

    measure: str
    least: float | None
    most: float | None
    from_words: int = 0


RULES = (
    Rule("n_words", 10, None),
    Rule("repeated_share", None, 0.2),
    Rule("mean_word_length", 2.5, 12.0, 20),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_share", 0.05, None, 50),
    Rule("duplicate_line_share", None, 0.4, 20),
)


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five that occurs more than once in the text, each word once.

    Windows are compared by 64-bit hashes. Only texts with a repeated window pay for the sort that
    finds the windows' places; a window then covers the words up to the next repeated one.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0).cast("long"),
                           lambda total, k: total + F.coalesce(
                               F.least(F.get(starts, k + 1) - F.get(starts, k), F.lit(WINDOW)), F.lit(WINDOW)))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda k, other: F.get(ordered, k)["hash"] == F.get(ordered, other)["hash"]
        found = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(found, lambda k: F.get(ordered, k)["at"]))

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda v, i: F.struct(v.alias("hash"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                .otherwise(let(let(ordered, repeated_starts), covered)))

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(hashes, count))


def _counts(text: Column) -> Column:
    """All counts of a text as one struct, with its words split once."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def from_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return let(words_of(text), from_words)


def _ratio(top: Column, bottom: Column) -> Column:
    return F.when(bottom > 0, top / bottom).otherwise(F.lit(0.0))


def _has_stop_word_list(text: Column, lang: Column) -> Column:
    letters = lambda other: F.length(F.regexp_replace(text, other, ""))
    listed = F.regexp_extract(F.lower(F.trim(lang)), "^[a-z]*", 0).isin(["", "und", *STOP_WORD_LANGUAGES])
    return F.coalesce(listed, F.lit(True)) & (2 * letters(r"\P{IsLatin}+") >= letters(r"\P{L}+"))


def _failed(c: Column, rules: tuple[Rule, ...], has_list: Column) -> Column:
    """Names of the measures that are out of bounds."""
    measures = {
        "n_words": c["n_words"],
        "repeated_share": _ratio(c["n_repeat_words"], c["n_words"]),
        "mean_word_length": _ratio(c["word_chars"], c["n_words"]),
        "symbols_per_word": _ratio(c["n_symbols"], c["n_words"]),
        "stop_word_share": _ratio(c["n_stop_words"], c["n_words"]),
        "duplicate_line_share": _ratio(c["n_dup_lines"], c["n_lines"]),
    }
    failed = []
    for rule in rules:
        out = F.lit(False)
        if rule.least is not None:
            out = out | (measures[rule.measure] < rule.least)
        if rule.most is not None:
            out = out | (measures[rule.measure] > rule.most)
        out = out & (c["n_words"] >= rule.from_words)
        if rule.measure == "stop_word_share":
            out = out & has_list  # last, for only texts that would fail pay for it
        failed.append(F.when(out, F.lit(rule.measure)))
    return F.array_compact(F.array(*failed))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add each document's counts, ``failed_rules`` (names of the measures out of bounds) and ``kept``.

    Counts and verdict are one expression, so a filter on ``kept`` that Spark moves below the
    projection still counts each text once.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_stop_words", "n_repeat_words"]
    has_list = _has_stop_word_list(F.col(text), F.col(lang).cast("string") if lang in docs.columns else F.lit(None).cast("string"))
    judged = let(_counts(F.col(text)), lambda c: F.struct(*[c[n].alias(n) for n in names], _failed(c, rules, has_list).alias("failed_rules")))
    return (docs.withColumn("__judged", judged)
            .withColumns({n: F.col("__judged")[n] for n in [*names, "failed_rules"]} | {"kept": F.size(F.col("__judged")["failed_rules"]) == 0})
            .drop("__judged"))
