"""Group free-text delay reasons by cause.

There is no predefined list of causes. They are extracted from reasons containing a cue such as
"because of", and each reason is assigned the most reported cause whose keywords it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.feeds.status import clean_feed, is_disrupted
from trackfeed.functions.text import NULL_TOKENS
from trackfeed.operators.dedup import keep_first, keep_last
from trackfeed.operators.joins import join_on, lookup_join
from trackfeed.storage import materialize

# English cues that start a cause phrase, place and time words that end it, and stop words.
CAUSE_CUES = (
    "because of",
    "due to",
    "owing to",
    "caused by",
    "held up by",
    "delayed by",
    "as a result of",
    "on account of",
)
PLACE_AND_TIME_WORDS = ("near", "at", "between", "outside", "until", "since", "while")
STOP_WORDS = (
    "a",
    "an",
    "the",
    "some",
    "earlier",
    "on",
    "in",
    "of",
    "with",
    "to",
    "is",
    "are",
)

_CAUSE_PATTERN = (
    rf"(?<![A-Za-z])(?i:{'|'.join(CAUSE_CUES)})\s+([\p{{L}}\p{{N}}' -]+?)"
    rf"(?= +(?:(?i:{'|'.join(PLACE_AND_TIME_WORDS)})\b|\p{{Lu}}\p{{Ll}})|[^\p{{L}}\p{{N}}' -]|\z)"
)


def extract_cause_phrase(reason: Column | str) -> Column:
    """Extract the lower-cased phrase after a cue, or an empty string if there is no cue.

    The phrase ends at a place or time word, a capitalised name, or punctuation.
    """
    return F.lower(F.trim(F.regexp_extract(reason, _CAUSE_PATTERN, 1)))


def group_causes(feed: DataFrame) -> DataFrame:
    """Return each distinct disruption reason with its ``cause`` and number of ``reports``.

    A cause is labelled with its most frequent phrase, and is null for reasons with no match.
    """
    reasons = materialize(
        clean_feed(feed)
        .filter(is_disrupted() & ~F.trim("reason").isin("", *NULL_TOKENS))
        .groupBy("reason")
        .agg(F.count("*").alias("reports"))
        .withColumn("phrase", extract_cause_phrase("reason"))
        .withColumn(
            "words", _extract_keywords(F.expr("if(phrase = '', lower(reason), phrase)"))
        )
    )
    matches = _match_causes(
        reasons.select("words").distinct(), _build_cause_lookup(reasons)
    )
    return join_on(reasons, matches, ["words"], "left").select(
        "reason", "cause", "reports"
    )


def _extract_keywords(text: Column) -> Column:
    """Return the sorted, distinct words of lower-case text, minus stop words and plural endings."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    keywords = F.array_except(words, F.lit(list(STOP_WORDS)))
    stems = F.transform(
        keywords, lambda word: F.regexp_replace(word, r"(?<=..[^s])s\z", "")
    )
    return F.array_sort(F.array_distinct(stems))


def _build_cause_lookup(reasons: DataFrame) -> DataFrame:
    """Return each keyword set found after a cue, its most frequent phrase and its rarest ``word``.

    Using the rarest word as the join key stops a common word, such as "train", from pairing every
    reason with every cause.
    """
    causes = (
        reasons.filter("phrase <> ''")
        .groupBy(F.col("words").alias("cause_words"), "phrase")
        .agg(F.sum("reports").alias("uses"))
        .groupBy("cause_words")
        .agg(
            F.expr("max(struct(uses, phrase)).phrase AS cause"),
            F.sum("uses").alias("uses"),
        )
        .withColumn("word", F.explode("cause_words"))
    )
    word_counts = causes.groupBy("word").agg(F.count("*").alias("shared_by"))
    lookup = keep_first(
        join_on(causes, word_counts, ["word"]), ["cause_words"], ["shared_by"]
    )
    return materialize(lookup)


def _match_causes(word_sets: DataFrame, causes: DataFrame) -> DataFrame:
    candidates = lookup_join(
        word_sets.withColumn("word", F.explode("words")), causes, ["word"]
    )
    matches = candidates.filter(F.size(F.array_except("cause_words", "words")) == 0)
    return keep_last(matches.select("words", "uses", "cause"), ["words"], ["uses"])
