"""Perplexity-based quality filtering, using language models trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackfeed.llm.corpus import stored, stored_meanwhile, prepare_texts
from trackfeed.llm.language_model import compute_cross_entropies, train_models
from trackfeed.llm.word_model import train_word_models, compute_word_entropies
from trackfeed.operators.joins import join_on, lookup_join
from trackfeed.storage import create_local_dataframe

MAX_LANGUAGES = 1000

_ENTROPY_COLUMNS = ("entropy", "shape_entropy")
_FOLDS = 2
_SLOTS = 2**16
_STEPS_PER_NAT = 1000


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    margin: float = 0.25,
    short_text_margin: int = 10,
    order: int = 3,
    vocabulary_size: int = 900,
    min_trusted: int = 10,
) -> DataFrame:
    """Classify each document by its perplexity under two Kneser-Ney models for its ``lang``.

    The word model uses the full vocabulary of the trusted texts. The shape model checks writing
    style: it replaces all but the ``vocabulary_size`` most frequent words with their word shape.
    Each model has its own threshold, and either can reject a document.

    The models are trained on all documents whose ``doc_id`` is in ``trusted``. Texts are hashed
    into two folds, each holding half of a language's trusted texts. Each fold is scored by the
    other fold's models, so no text is scored by a model trained on it.
    A language's threshold is the ``quantile`` of its trusted documents' log perplexities, so the
    false rejection rate does not depend on how much low-quality text the corpus contains. The
    threshold is then raised by ``margin`` times its distance from the median, plus
    ``short_text_margin`` / tokens times that distance, because a mean over few tokens is noisy.

    Languages with fewer than ``min_trusted`` distinct trusted texts per fold fall back to pooled
    models trained on all trusted texts, and use those texts' median-to-``quantile`` distance.
    Pooled models give high perplexity to all text in a low-resource language, so the distance is
    measured from the language's own median when that is higher. This median comes from its trusted
    documents, or from all its documents if none are trusted. Score spread also varies by language,
    so the distance from its documents' median down to their 1 - ``quantile`` quantile is added;
    low-quality text does not distort this lower tail.

    Returns one row per document with ``doc_id``, ``lang``, ``n_words``, ``perplexity``,
    ``threshold``, the shape model's ``shape_perplexity`` and ``shape_threshold``, and ``keep``. A
    perplexity equal to the threshold passes. A null, empty or blank text has no perplexity and is
    rejected. A null ``lang`` is treated as a separate language. If there are too few trusted texts
    even for pooled models, documents with words are kept, with null perplexities and thresholds.
    See :mod:`trackfeed.llm` for other edge cases.
    """
    texts = prepare_texts(docs, "lang").selectExpr(
        "doc_id",
        "string(lang) AS lang",
        "make_valid_utf8(text) AS text",
        f"int(pmod(xxhash64(text), {_SLOTS})) AS slot",
        # The first-byte check usually short-circuits, avoiding a full decode for the regex.
        r"text >= '!' OR text RLIKE '[^ \\t-\\r]' AS has_words",
    )
    trusted_ids = trusted.selectExpr("bigint(doc_id) AS doc_id").distinct()
    trusted_texts = lookup_join(
        texts.filter("has_words"), trusted_ids, ["doc_id"], "left_semi"
    )
    with stored_meanwhile(trusted_texts) as trusted_texts:
        fold_boundaries = _compute_fold_boundaries(trusted_texts, min_trusted)
        pooled_boundary = None
        if not _with_folds(texts, fold_boundaries).filter("cut IS NULL").isEmpty():
            pooled_boundary = _compute_fold_boundaries(
                trusted_texts.withColumn("lang", F.lit("")), min_trusted
            ).get("")
        pooled_offset = _FOLDS * len(fold_boundaries)
        lang_model_id = F.expr("first_model + int(slot > cut)")
        pooled_model_id = pooled_offset + (F.col("slot") > F.lit(pooled_boundary)).cast(
            "int"
        )
        training_model_id = F.explode(
            F.array_compact(F.array(lang_model_id, pooled_model_id))
        ).alias("model")
        training_texts = _with_folds(trusted_texts, fold_boundaries).select(
            "doc_id", "text", training_model_id
        )
        scoring_model_id = (
            F.coalesce(lang_model_id, pooled_model_id).bitwiseXOR(1).alias("model")
        )
        scoring_texts = _with_folds(texts, fold_boundaries).select(
            "doc_id", "text", scoring_model_id
        )
        scoring_texts = scoring_texts.dropna(subset="model")
        # Run the shape models first to free their shuffle files before storing the much larger word models.
        shape_models = train_models(
            training_texts, pooled_offset + _FOLDS, order, vocabulary_size
        )
        shape_scores = stored(compute_cross_entropies(scoring_texts, shape_models))
        word_models = train_word_models(training_texts, pooled_offset + _FOLDS, order)
    scores = stored(
        texts.select("doc_id", "lang", "has_words")
        .join(compute_word_entropies(scoring_texts, word_models), "doc_id", "left")
        .join(
            shape_scores.selectExpr("doc_id", "entropy AS shape_entropy"),
            "doc_id",
            "left",
        )
    )

    quantiles = F.broadcast(
        stored(_entropy_quantiles(scores, trusted_ids, fold_boundaries, quantile))
    )
    total_margin = margin + short_text_margin / (F.col("n_words") + 1)

    def compute_threshold(entropy_col: str) -> Column:
        median = F.col(f"{entropy_col}_median")
        upper_quantile = F.col(f"{entropy_col}_high")
        return upper_quantile + total_margin * (upper_quantile - median)

    passes_word_model, passes_shape_model = (
        F.col(name) <= compute_threshold(name) for name in _ENTROPY_COLUMNS
    )
    return join_on(scores, quantiles, ["lang"], "left", nulls_match=True).select(
        "doc_id",
        "lang",
        F.expr("if(has_words, n_words, 0) AS n_words"),
        F.exp("entropy").alias("perplexity"),
        F.exp(compute_threshold("entropy")).alias("threshold"),
        F.exp("shape_entropy").alias("shape_perplexity"),
        F.exp(compute_threshold("shape_entropy")).alias("shape_threshold"),
        (
            F.col("has_words")
            & F.coalesce(passes_word_model & passes_shape_model, F.lit(True))
        ).alias("keep"),
    )


def _compute_fold_boundaries(
    trusted_texts: DataFrame, min_trusted: int
) -> dict[str | None, float]:
    """Return the median hash slot for each language with enough distinct trusted texts."""
    distinct_texts = trusted_texts.select("lang", "slot", F.xxhash64("text")).distinct()
    lang_stats = distinct_texts.groupBy("lang").agg(
        F.count("*").alias("n"), F.median("slot").alias("cut")
    )
    eligible_langs = (
        lang_stats.filter(F.col("n") >= _FOLDS * min_trusted)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(eligible_langs) > MAX_LANGUAGES:
        raise ValueError(
            f"the trusted documents have more than {MAX_LANGUAGES} languages"
        )
    return {row.lang: row.cut for row in eligible_langs}


def _with_folds(
    texts: DataFrame, fold_boundaries: dict[str | None, float]
) -> DataFrame:
    """Filter to texts with words and left-join their language's ``first_model`` and ``cut``."""
    fold_lookup = create_local_dataframe(
        texts.sparkSession,
        [
            {"lang": lang, "first_model": i * _FOLDS, "cut": fold_boundaries[lang]}
            for i, lang in enumerate(fold_boundaries)
        ],
        StructType.fromDDL("lang string, first_model int, cut double"),
    )
    non_blank_texts = texts.filter("has_words")
    return join_on(
        non_blank_texts, F.broadcast(fold_lookup), ["lang"], "left", nulls_match=True
    )


def _entropy_quantiles(
    scores: DataFrame,
    trusted_ids: DataFrame,
    fold_boundaries: dict[str | None, float],
    quantile: float,
) -> DataFrame:
    """Return the ``_median`` and ``_high`` quantiles of both entropy columns for each language.

    Exact percentile aggregates keep a count per distinct value, so entropies are rounded first to
    bound the aggregation state regardless of corpus size.
    """
    rounded_scores = (
        _with_folds(scores.filter("entropy IS NOT NULL"), fold_boundaries)
        .join(trusted_ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
        .withColumns(
            {
                name: F.ceil(F.col(name) * _STEPS_PER_NAT) / _STEPS_PER_NAT
                for name in _ENTROPY_COLUMNS
            }
        )
    )

    def build_entropy_exprs(*templates: str) -> list[Column]:
        return [
            F.expr(sql.format(e=name, q=float(quantile)))
            for name in _ENTROPY_COLUMNS
            for sql in templates
        ]

    lang_stats = stored(
        rounded_scores.groupBy("lang", "cut").agg(
            *build_entropy_exprs(
                "coalesce(median({e}) FILTER (WHERE trusted), median({e})) AS {e}_median",
                "percentile({e}, {q}D) FILTER (WHERE trusted) AS {e}_high",
                "median({e}) - percentile({e}, 1 - {q}D) AS {e}_scatter",
            )
        )
    )
    if lang_stats.filter("cut IS NULL").isEmpty():
        return lang_stats.drop("cut")
    pooled_stats = join_on(
        rounded_scores.filter("trusted"),
        lang_stats.drop("cut"),
        ["lang"],
        nulls_match=True,
    ).agg(
        *build_entropy_exprs(
            "median({e}) AS {e}_pooled_median",
            "percentile({e} - {e}_median, {q}D) AS {e}_distance",
        )
    )
    median_sql = "greatest({e}_median, {e}_pooled_median)"
    return lang_stats.crossJoin(pooled_stats).select(
        "lang",
        *build_entropy_exprs(
            "nvl2(cut, {e}_median, " + median_sql + ") AS {e}_median",
            "nvl2(cut, {e}_high, "
            + median_sql
            + " + {e}_distance + {e}_scatter) AS {e}_high",
        ),
    )
