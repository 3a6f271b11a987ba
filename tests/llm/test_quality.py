"""Tests that the sharded model matches a reference Kneser-Ney model and filters low-quality text."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow as pa
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, TextGenerator, split_words
from tests.support import create_df, read_snapshot_rows, collect_tuples
from trackfeed.llm import language_model, parcels, queries, word_model
from trackfeed.llm.arrays import iter_rows
from trackfeed.llm.language_model import compute_cross_entropies, train_models
from trackfeed.llm.quality import classify_quality
from trackfeed.llm.vocabulary import ngrams, token_count
from trackfeed.session import using_settings


def build_reference_model(grams, vocab_size):
    """Return an n-gram probability function using interpolated modified Kneser-Ney smoothing."""
    counts, followers_by_order = Counter(grams), {}
    for order in range(len(grams[0]), 0, -1):
        n, discounts = Counter(counts.values()), [0.5, 1, 1.5]
        if n[1] and n[2] and n[3]:
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts = (
                estimates
                if all(0 < d < k for k, d in enumerate(estimates, 1))
                else discounts
            )
        followers = defaultdict(dict)
        for gram, count in counts.items():
            followers[gram[:-1]][gram[-1]] = count, discounts[min(count, 3) - 1]
        followers_by_order[order], counts = followers, Counter(
            gram[1:] for gram in counts
        )

    def probability(gram):
        if not gram:
            return 1 / vocab_size
        if not (context_stats := followers_by_order[len(gram)].get(gram[:-1])):
            return probability(gram[1:])
        total, discounted_mass = map(sum, zip(*context_stats.values()))
        count, discount = context_stats.get(gram[-1], (0, 0))
        return (count - discount + discounted_mass * probability(gram[1:])) / total

    return probability


@pytest.mark.parametrize("order, tasks", [(2, "8"), (4, "40")])
def test_entropies_match_reference_model(spark, order, tasks):
    generator = TextGenerator(4)
    schema = "doc_id bigint, text string, model int"
    rows = [(n, generator.text(generator.randrange(60)), n % 2) for n in range(330)]
    train_rows = rows[:300]
    eval_rows = [*rows[290:], (400, "", 0), (401, "NEW!! NEW!! 7", 1)]
    models = train_models(
        create_df(spark, train_rows, schema), 2, order, vocabulary_size=80
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        result = sorted(
            collect_tuples(
                compute_cross_entropies(create_df(spark, eval_rows, schema), models)
            )
        )

    def extract_ngrams(*texts):
        _, grams = ngrams(pa.array(texts), models.layout.vocabulary, order)
        return list(map(tuple, grams.tolist()))

    vocab_size = token_count(models.layout.vocabulary)
    reference_models = [
        build_reference_model(
            extract_ngrams(*(r[1] for r in train_rows[n::2])), vocab_size
        )
        for n in (0, 1)
    ]
    context = extract_ngrams("ba ko ba")[2][:-1]
    assert sum(
        reference_models[0]((*context, token)) for token in range(vocab_size)
    ) == pytest.approx(1)
    for (doc_id, text, model), row in zip(eval_rows, result, strict=True):
        entropy = fmean(
            -math.log(reference_models[model](gram)) for gram in extract_ngrams(text)
        )
        assert row == (doc_id, len(split_words(text)), pytest.approx(entropy, abs=1e-5))


@pytest.mark.parametrize("order, pass_bytes", [(2, 2**20), (3, 3000), (4, 2**20)])
def test_word_entropies_match_reference_model(spark, monkeypatch, order, pass_bytes):
    monkeypatch.setattr(word_model, "_TEXT_BYTES_PER_PASS", pass_bytes)
    generator = TextGenerator(4)
    schema = "doc_id bigint, text string, model int"
    rows = [(n, generator.text(generator.randrange(120)), n % 2) for n in range(330)]
    train_rows = rows[:300]
    eval_rows = [*rows[290:], (400, "", 0), (401, "NEW!! NEW!! 7", 1)]
    models = word_model.train_word_models(
        create_df(spark, train_rows, schema), 2, order
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result = sorted(
            collect_tuples(
                word_model.compute_word_entropies(
                    create_df(spark, eval_rows, schema), models
                )
            )
        )

    def extract_ngrams(text):
        padded = ["<s>"] * (order - 1) + split_words(text) + ["</s>"]
        return list(zip(*(padded[offset:] for offset in range(order))))

    train_ngrams = [
        [gram for row in train_rows[n::2] for gram in extract_ngrams(row[1])]
        for n in (0, 1)
    ]
    reference_models = [
        build_reference_model(grams, len({gram[-1] for gram in grams}) + 1)
        for grams in train_ngrams
    ]
    for (doc_id, text, model), row in zip(eval_rows, result, strict=True):
        entropy = fmean(
            -math.log(reference_models[model](gram)) for gram in extract_ngrams(text)
        )
        assert row == (doc_id, len(split_words(text)), pytest.approx(entropy, abs=1e-5))


def test_each_pass_shuffles_only_required_word_model(spark, monkeypatch):
    generator = TextGenerator(4)
    schema = "doc_id bigint, text string, model int"
    rows = [(n, generator.text(60), n % 3) for n in range(90)]
    texts_df = create_df(spark, rows, schema).coalesce(1)
    original_deliver = parcels.deliver
    shuffled = Counter()
    monkeypatch.setattr(
        word_model, "_TEXT_BYTES_PER_PASS", sum(len(row[1]) for row in rows) // 2
    )
    models = word_model.train_word_models(texts_df, 3, 3)

    def deliver_spy(payloads_df, *args):
        counts_df = payloads_df.filter(f"kind = {word_model._COUNTS}").select("records")
        shuffled.update(set(collect_tuples(counts_df)))
        return original_deliver(payloads_df, *args)

    monkeypatch.setattr(parcels, "deliver", deliver_spy)
    assert word_model.compute_word_entropies(texts_df, models).count() == len(rows)
    assert shuffled == Counter(
        collect_tuples(models.counts.union(models.unigrams).select("records"))
    )


def test_unknown_words_with_common_shape_are_rejected(spark):
    generator = TextGenerator(7)
    # The gibberish is synthetic test data.
    gibberish = " ".join(
        "".join(generator.choices("cdfghjpqvwxz", k=6)) for _ in range(80)
    )
    texts = [*(generator.text(80) for _ in range(201)), gibberish]
    docs_df = create_df(
        spark, [(n, text, "xx") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    classified_df = classify_quality(docs_df, spark.range(200).toDF("doc_id")).filter(
        "doc_id >= 200"
    )
    assert dict(collect_tuples(classified_df.select("doc_id", "keep"))) == {
        200: True,
        201: False,
    }


def test_hot_context_token_does_not_skew_tasks(spark):
    generator = TextGenerator(4)
    schema = "doc_id bigint, text string, model int"
    rows = [(n, generator.text(30) if n % 3 else "SPAM " * 30, 0) for n in range(1500)]
    texts_df = create_df(spark, rows, schema)
    layout = language_model._NgramLayout(["ba", "ko"], 3, shards=64)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        subpartitions = language_model._subpartitions_per_shard(texts_df, layout)
    requests = language_model._ask(
        texts_df.toArrow().to_batches(), layout, subpartitions
    )
    request_counts = Counter()
    for subpartition, _, payload in iter_rows(requests):
        request_counts[subpartition] += len(parcels.unpack(payload, layout.question))
    assert (
        request_counts.total() == 31 * len(rows)
        and max(request_counts.values()) < 1.2 * request_counts.total() / 32
    )


def test_rare_words_map_to_shape_and_repeat_tokens():
    _, grams = ngrams(pa.array(["the the cat dog dog Cat dog.", ""]), ["the"], 2)
    the, the_again, cat, dog, dog_again, capitalized, punctuated, end, empty_end = (
        grams[:, 1].tolist()
    )
    assert (the, cat, end) == (the_again, dog, empty_end)
    assert len({the, cat, dog_again, capitalized, punctuated, end}) == 6


def test_only_ascii_whitespace_texts_have_no_words(spark):
    texts = ["", " \t\n\v\f\r", " a", "\ta", "!", "\0", "\x1f", "\xa0", "é"]
    docs_df = create_df(
        spark, [(n, text, "xx") for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    classified_df = classify_quality(docs_df, docs_df.limit(0)).select("doc_id", "keep")
    assert sorted(collect_tuples(classified_df)) == [
        (n, n > 1) for n in range(len(texts))
    ]


def test_edge_case_rows(odd_docs, odd_texts):
    classified_df = classify_quality(
        odd_docs, odd_docs.filter("doc_id % 2 = 0 OR doc_id IS NULL")
    )
    rows = {row.doc_id: row for row in classified_df.collect()}
    assert classified_df.count() == len(rows) and rows.keys() == odd_texts.keys()
    for doc_id, text in odd_texts.items():
        row = rows[doc_id]
        assert row.n_words == len(split_words(text))
        assert row.keep == (
            row.n_words > 0
            and row.perplexity <= row.threshold
            and row.shape_perplexity <= row.shape_threshold
        )
    assert fmean(row.keep for row in rows.values()) > 0.95


def test_uses_per_language_models_with_pooled_fallback(spark):
    generator = TextGenerator(6)
    rows = [(n, generator.text(80), "low") for n in range(150)]
    rows += [(n, generator.text(80).upper(), "high") for n in range(150, 300)]
    upper_text = generator.text(80).upper()
    rows += [
        (300, upper_text, "low"),
        (301, upper_text, "high"),
        (302, upper_text, "new"),
        (303, "", "new"),
    ]
    classified_df = classify_quality(
        create_df(spark, rows, DOCUMENT_SCHEMA), spark.range(300).toDF("doc_id")
    )
    held_out_df = (
        classified_df.filter("doc_id >= 300")
        .orderBy("doc_id")
        .selectExpr("keep", "perplexity > 0")
    )
    assert collect_tuples(held_out_df) == [
        (False, True),
        (True, True),
        (True, True),
        (False, None),
    ]


def test_language_with_minimum_trusted_texts_is_scored(spark):
    generator = TextGenerator(8)
    docs_df = create_df(
        spark, [(n, generator.text(80), "xx") for n in range(20)], DOCUMENT_SCHEMA
    )
    assert docs_df.filter("pmod(xxhash64(text), 2) = 0").count() != 10
    assert (
        classify_quality(docs_df, docs_df)
        .filter("perplexity > 0 AND threshold > 0")
        .count()
        == 20
    )


def test_rejects_only_spam_in_languages_with_few_or_no_trusted_texts(spark):
    generator = TextGenerator(6)
    greek = str.maketrans("bakomirétuñesl", "βακομιρήτυνεσλ")
    rows = [(n, generator.text(80), "xx" if n < 200 else "few") for n in range(220)]
    rows += [(n, generator.text(80).translate(greek), "none") for n in range(220, 240)]
    # The spam is synthetic test data.
    rows += [(240, "BUY!! NOW!! " * 40, "few"), (241, "BUY!! NOW!! " * 40, "none")]
    classified_df = classify_quality(
        create_df(spark, rows, DOCUMENT_SCHEMA), spark.range(203).toDF("doc_id")
    )
    low_resource_rows = classified_df.filter("lang <> 'xx'").collect()
    assert {row.doc_id for row in low_resource_rows if not row.keep} == {240, 241}
    assert all(row.perplexity and row.threshold for row in low_resource_rows)


def test_empty_table(no_docs):
    assert classify_quality(no_docs, no_docs).isEmpty()


def test_accuracy_on_held_out_labels(spark, sample_dir):
    trusted_df = queries.trusted_ids(spark, sample_dir).filter("doc_id % 3 > 0")
    docs_df = queries.table(spark, sample_dir, "documents")
    classified_df = classify_quality(docs_df, trusted_df, min_trusted=5)
    keep_by_id = dict(collect_tuples(classified_df.select("doc_id", "keep")))
    labels = read_snapshot_rows(sample_dir, "labels")
    assert (
        fmean(
            keep_by_id[r["doc_id"]]
            for r in labels
            if r["quality"] and r["doc_id"] % 3 == 0
        )
        > 0.97
    )
    assert fmean(keep_by_id[r["doc_id"]] for r in labels if not r["quality"]) < 0.1
