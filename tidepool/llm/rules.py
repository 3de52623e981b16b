"""Quality rules: a table of thresholds compiled into one projection.

A rule bounds one measure of a text, such as its words, the share of symbols,
stop words or repeated lines.  The table becomes one column expression per rule
over the measures, so all rules are checked while the texts are scanned, with
built-in functions only and without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Frequent words of each language, by its code.  They are looked for as written, so text in capitals has none.
STOP_WORDS = {
    "en": "the of and to in a is that for was are as with on this from by it be or at not have an",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an war",
    "fr": "le la les de des du et en un une est que qui dans pour sur pas au par il ce plus son ne",
    "es": "el la los las de del y en un una que es por con para se no su al lo como más o fue",
}


class Rule(NamedTuple):
    """A text fails when ``measure`` is below ``least`` or above ``most``; ``lang`` limits the rule to one language."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    lang: str | None = None


RULES = (
    Rule("few_words", "n_words", least=10),
    Rule("repeated_words", "repeated_share", most=0.2),
    Rule("short_words", "mean_word_chars", least=2.5),
    Rule("long_words", "mean_word_chars", most=12),
    Rule("symbols", "symbols_per_word", most=0.25),
    Rule("repeated_lines", "repeated_line_share", most=0.4),
    Rule("bullets", "bullet_line_share", most=0.9),
    Rule("cut_lines", "ellipsis_line_share", most=0.4),
    *(Rule("stop_words", "stop_word_share", least=0.04, lang=lang) for lang in STOP_WORDS),
)


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows of ``size`` words that an array holds twice or more.

    Windows are compared by 64-bit hashes.  Sorted hashes bring equal windows
    together, so long texts take no longer per word than short ones.
    """
    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + n) for n in range(1, size)]))

    def covered(w: Column) -> Column:
        places = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        found = _with(places, lambda s: F.filter(s, lambda x, i: (
            (i > 0) & (F.get(s, i - 1)["window"] == x["window"])) | F.coalesce(
                F.get(s, i + 1)["window"] == x["window"], F.lit(False))))
        starts = F.sort_array(F.transform(found, lambda x: x["at"]))
        # each repeated window adds the words up to the next one's start
        return _with(starts, lambda s: F.aggregate(F.transform(s, lambda x, i: F.least(
            F.coalesce(F.get(s, i + 1) - x, F.lit(size)), F.lit(size))), F.lit(0), lambda a, b: a + b))

    hashes = F.transform(words, lambda x: F.xxhash64(x))
    return _with(_with(hashes, windows), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def measures(text: str, lang: str | None) -> tuple[dict[str, Column], dict[str, Column], dict[str, Column]]:
    """Columns for the parts of a text, then the counts over the parts, then the measures over the counts."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    parts = {"__words": F.array_remove(F.split(body, GAP), ""),
             "__lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))}
    words, lines = F.col("__words"), F.col("__lines")
    stop = F.lit(0)
    for code, listed in STOP_WORDS.items() if lang else ():
        found = F.size(F.filter(words, lambda x: x.isin(listed.split())))
        stop = F.when(F.col(lang) == code, found).otherwise(stop)
    counts = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)), "n_repeat_words": repeated_words(words),
        "__n_lines": F.size(lines), "__stop": stop,
        "__bullets": F.size(F.filter(lines, lambda x: F.ltrim(x).substr(1, 1).isin("-", "*", "•"))),
        "__cut": F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")))}
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    ratios = {
        "n_words": F.col("n_words"), "mean_word_chars": F.when(F.col("n_words") > 0, per("word_chars", "n_words")),
        "symbols_per_word": per("n_symbols", "n_words"), "repeated_share": per("n_repeat_words", "n_words"),
        "repeated_line_share": per("n_dup_lines", "__n_lines"), "bullet_line_share": per("__bullets", "__n_lines"),
        "ellipsis_line_share": per("__cut", "__n_lines"),
        # one stop word more than there are, so that a short text is not judged by chance
        "stop_word_share": (F.col("__stop") + 1) / F.greatest("n_words", F.lit(1))}
    return parts, {k: v.cast("long") for k, v in counts.items()}, ratios


def failures(rules: Sequence[Rule], values: dict[str, Column], lang: str | None) -> Column:
    """Names of the rules that a text breaks, in the table's order; a measure without a value breaks none."""
    broken = []
    for rule in rules:
        value = values[rule.measure]
        out = F.lit(False)
        if rule.least is not None:
            out = out | (value < rule.least)
        if rule.most is not None:
            out = out | (value > rule.most)
        if rule.lang is not None:
            out = out & (F.col(lang) == rule.lang)
        broken.append(F.when(out, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id", text: str = "text",
          lang: str | None = "lang") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failed) for every document.

    Words are runs of anything but ASCII white space, and lines are cut at line
    feeds.  ``n_dup_lines`` counts lines with a word that equal an earlier
    line, ``n_repeat_words`` words in runs of five that the text repeats.
    ``failed`` names the broken rules; a document without any is good.

    Null and empty texts have no words, and ``few_words`` is all they break.
    Rules of a language do not apply to others, nor to a null language; with
    ``lang=None`` they must be left out of ``rules``.  Repeated rows are judged
    as often as they come, null ids like others.  Other columns are not read.
    """
    parts, counts, ratios = measures("__text", lang and "__lang")
    columns = [F.col(doc_id).alias("doc_id"), F.col(text).alias("__text")] + ([F.col(lang).alias("__lang")] if lang else [])
    measured = docs.select(*columns).withColumns(parts).withColumns(counts)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failures(
        rules, ratios, lang and "__lang").alias("failed"))
