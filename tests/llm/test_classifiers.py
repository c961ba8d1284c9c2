"""Tests for the quality and toxicity classifiers. All sites, insults and threats are synthetic."""

import random
import string
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from stridelake.llm import quality, queries, toxicity
from stridelake.llm.lasso import ENTRY_DTYPE, LassoModels
from stridelake.llm.linear import sigmoid
from stridelake.llm.queries import load
from stridelake.scratch import ScratchDirectory
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    write_dataset,
    documents,
    random_words,
    load_texts,
)

HOLDOUT_FILTER = "doc_id % 4 = 0"


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return [
        load(spark, str(data_dir / "sf0.1"), name) for name in ("documents", "labels")
    ]


def precision_and_recall(df, prediction_expr, label_expr):
    predicted, actual = np.array(
        collect_sorted_rows(
            df.where(HOLDOUT_FILTER), expr(prediction_expr), expr(label_expr)
        )
    ).T
    return (predicted & actual).sum() / predicted.sum(), (
        predicted & actual
    ).sum() / actual.sum()


def test_quality_precision_and_recall_on_holdout(labelled):
    docs, labels = labelled
    train_labels = labels.where(f"NOT {HOLDOUT_FILTER}")
    scores = quality.score_quality(docs, train_labels, col("source"), col("lang")).drop(
        "quality"
    )
    eval_df = scores.join(labels, "doc_id")
    assert min(precision_and_recall(eval_df, "NOT kept", "quality = 0")) > 0.98


def test_site_priors_shrink_for_small_sites_and_decide_borderline_docs_for_large_sites(
    spark,
):
    sites = {("good", "a"): [4] * 200, ("bad", "a"): [-4] * 200, ("new", "a"): [-4]}
    sites |= {("good", "spam"): [-4] * 50, ("good", "fresh"): [], ("bad", "fresh"): []}
    rows = [
        (*site, float(evidence))
        for site, site_evidence in sites.items()
        for evidence in [*site_evidence, 0]
    ]
    with ScratchDirectory(spark, "test") as scratch:
        scored_df = quality.with_site_priors(
            make_df(spark, "host string, path string, evidence double", rows), scratch
        )
        borderline_rows = collect_sorted_rows(
            scored_df.where("evidence = 0"), "host", "path", "quality"
        )
    scores = {(host, path): score for host, path, score in borderline_rows}
    assert scores["good", "a"] > 0.95 > scores["good", "fresh"] > 0.7
    assert max(scores["bad", "a"], scores["bad", "fresh"], scores["good", "spam"]) < 0.1
    assert 0.1 < scores["new", "a"] < 0.5


def test_quality_query_matches_reference_posteriors_when_sources_differ(
    spark, corpus, tmp_path
):
    labels = load(spark, corpus, "labels")
    is_content_farm = (col("quality") == 0) & (col("doc_id") % 3 > 0)
    docs = load(spark, corpus, "documents").join(labels, "doc_id", "left")
    docs = docs.withColumn(
        "source", when(is_content_farm, "farm").otherwise(col("source"))
    )
    docs = docs.withColumn(
        "lang", when(col("quality") == 0, "xx").otherwise(col("lang"))
    )
    scores = queries.quality_scores(
        spark, write_dataset(tmp_path, documents=docs, labels=labels)
    )
    scores_pdf = (
        scores.join(docs.select("doc_id", "source", "lang"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    text_quality, scores_pdf["corpus"] = scores_pdf["text_quality"], 0

    def posterior(prior, parent_col, group_col):
        """Shrink each row's leave-one-out group mean to the prior, using between-group variance."""
        group, parent_group = (
            scores_pdf.groupby(keys)["text_quality"]
            for keys in ([parent_col, group_col], parent_col)
        )
        n = group.transform("size")
        mean = group.transform("mean")
        dof = 1 - n / parent_group.transform("size")
        excess_variance = (
            (mean - parent_group.transform("mean")) ** 2
            - text_quality.var(ddof=0) * dof / n
        ).sum()
        prior_strength = max(
            text_quality.var(ddof=0) * dof.sum() / excess_variance - 1, 1
        )
        return (n * mean - text_quality + prior_strength * prior) / (
            n - 1 + prior_strength
        )

    def odds(probability):
        return probability / (1 - probability)

    host_quality = posterior(text_quality.mean(), "corpus", "source")
    path_quality = posterior(host_quality, "source", "lang")
    combined = 1 / (
        1 + odds(text_quality.mean()) / odds(text_quality) / odds(path_quality)
    )
    actual = scores_pdf[["host_quality", "path_quality", "quality"]].to_numpy()
    assert actual == pytest.approx(
        pd.concat([host_quality, path_quality, combined], axis=1).to_numpy(), abs=1e-5
    )
    assert (
        scores_pdf["kept"].equals(combined >= 0.5)
        and path_quality.max() - path_quality.min() > 0.5
    )


def test_conflicting_labels_use_mean_for_quality_and_max_for_toxicity(spark):
    docs = documents(spark, [["rude", "words"]] * 40)
    label_rows = [
        (doc_id, label, label) for doc_id in range(40) for label in (1, 0, 0, 0, None)
    ]
    labels = make_df(spark, "doc_id long, quality int, toxic int", label_rows)
    scores = quality.score_quality(docs, labels, lit(None), lit(None))
    assert scores.first().text_quality == pytest.approx(0.25, abs=0.05)
    assert (
        toxicity.score_chain(docs, toxicity.fit_chain(docs, labels, ["toxic"]))
        .first()
        .toxic
    )
    untrained_chain = toxicity.fit_chain(
        docs.limit(0), labels.limit(0), ["quality", "toxic"]
    )
    assert not toxicity.score_chain(docs, untrained_chain).first().toxic


def test_extracts_url_host_and_section(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=/y/",
        "http://example.org/page",
        "not a url",
        None,
    ]
    url_cols = quality.url_host(col("url")), quality.url_section(col("url"))
    actual = make_df(spark, "url string", zip(urls)).select(*url_cols).collect()
    assert actual == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_edge_case_rows_are_kept_and_not_flagged_without_valid_labels(spark, odd_docs):
    labels = make_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(3, None, None), (None, 0, 1)] * 2,
    )
    scores = quality.score_quality(odd_docs, labels, col("source"), col("lang"))
    assert dict(collect_sorted_rows(scores, "doc_id", "kept")) == dict.fromkeys(
        EDGE_CASE_TEXTS, True
    )
    chain = toxicity.fit_chain(odd_docs, labels, ["toxic"])
    predictions = toxicity.score_chain(odd_docs, chain)
    assert dict(collect_sorted_rows(predictions, "doc_id", "toxic")) == dict.fromkeys(
        EDGE_CASE_TEXTS, False
    )
    assert toxicity.score_chain(odd_docs.limit(0), chain).isEmpty()


def test_toxicity_precision_and_recall_on_holdout(labelled):
    docs, labels = labelled
    train_labels = labels.where(f"NOT {HOLDOUT_FILTER}").withColumn(
        "spam", 1 - col("quality")
    )
    chain = toxicity.fit_chain(docs, train_labels, ["spam", "toxic"])
    scores = toxicity.score_chain(docs, chain).withColumnRenamed("toxic", "flagged")
    eval_df = scores.join(labels, "doc_id")
    precision, recall = precision_and_recall(eval_df, "flagged", "toxic = 1")
    # Low-quality documents are often labelled toxic without containing a toxic word, so high
    # recall is only achievable on readable text.
    readable_metrics = precision_and_recall(
        eval_df.where("quality = 1"), "flagged", "toxic = 1"
    )
    assert precision > 0.95 and min(readable_metrics) > 0.98
    reported_metrics = chain.links[1].held_out_precision, chain.links[1].held_out_recall
    assert reported_metrics == pytest.approx((precision, recall), abs=0.03)


def test_chaining_improves_recall_for_sparsely_labelled_category(spark):
    rng = random.Random(5)
    insults = [f"{letter}{letter}q{letter}z{letter}" for letter in "bcfghjkmpuvwxy"]
    texts, labels = [], []
    for doc_id in range(900):
        insult = rng.choice(insults) if doc_id % 3 == 0 else ""
        texts.append([*random_words(doc_id, 20), insult])
        # Labels for the second category cover at most half of the distinct insults.
        is_labelled = doc_id < 450 and insult not in insults[7:]
        labels.append(
            (doc_id, int(bool(insult)), int(bool(insult)) if is_labelled else None)
        )
    docs = documents(spark, texts)
    labels = make_df(spark, "doc_id long, insult int, toxic int", labels)

    def recall(categories):
        predictions = toxicity.score_chain(
            docs, toxicity.fit_chain(docs, labels, categories)
        )
        return np.mean(
            [
                is_toxic
                for doc_id, is_toxic in collect_sorted_rows(
                    predictions, "doc_id", "toxic"
                )
                if doc_id % 3 == 0
            ]
        )

    assert recall(["toxic"]) < 0.7 and recall(["insult", "toxic"]) > 0.95


def test_toxicity_query_matches_reference_chain_scoring(spark, corpus):
    labels = load(spark, corpus, "labels").withColumn("spam", 1 - col("quality"))
    chain = toxicity.fit_chain(
        load(spark, corpus, "documents"), labels, ["spam", "toxic"]
    )
    expected, terms = [], chain.terms.to_pylist()
    for doc_id, text in load_texts(corpus).items():
        words, counts = text.split(), Counter()
        for word, run in groupby(words):
            normalized, run_length = word.lower().strip(string.punctuation), len(
                list(run)
            )
            prefixes = [
                f"starts {normalized[:length]}"
                for length in range(3, min(len(normalized), 8))
            ]
            word_terms = [
                normalized,
                *prefixes,
                f"ends {word[-2:]}",
                *["word in a row"] * (run_length >= 4),
            ]
            counts.update(word_terms * run_length)
        features = [min(600 * counts[term] / (len(words) + 300), 4) for term in terms]
        features = np.array(features, np.float32).tolist()
        for link in chain.links:
            features.append(float(sigmoid(link.bias + link.weights @ features)))
        expected.append((doc_id, features[-1] >= 0.5, features[-1], features[-2]))
    assert_rows(queries.toxicity_scores(spark, corpus), expected)


def test_lasso_working_set_matches_full_fit_without_label_leakage(spark):
    rng = np.random.default_rng(1)
    values = (rng.random((300, 600)) < np.repeat([0.2, 0.05], [20, 580])).astype(
        np.float32
    )
    labels = (values[:, :10].sum(axis=1) > values[:, 10:20].sum(axis=1)).astype(float)
    columns = [[(row, 1) for row in np.flatnonzero(column)] for column in values.T]
    features = [
        (str(i), np.array(column, ENTRY_DTYPE).tobytes())
        for i, column in enumerate(columns)
    ]
    train_masks = np.arange(300) < [[250], [300]]
    models = LassoModels(labels, train_masks)
    models.fit(make_df(spark, "name string, entries binary", features), {})

    for model_idx, train_mask in enumerate(train_masks):
        design = np.vstack(
            [np.column_stack([np.ones(300), values])[train_mask], np.eye(601)[0]]
        )
        target, penalties = np.append(labels[train_mask], 0), np.append(
            0, np.full(600, 0.5)
        )

        def loss(weights):
            log_odds = design @ weights
            regularization = penalties @ np.maximum(weights, -4 * weights)
            return np.logaddexp(0, log_odds).sum() - target @ log_odds + regularization

        reference_weights = np.zeros(601)
        step_size = 4 / np.linalg.norm(design, 2) ** 2
        for _ in range(10_000):
            reference_weights -= step_size * (
                (sigmoid(design @ reference_weights) - target) @ design
            )
            reference_weights -= reference_weights.clip(
                -4 * step_size * penalties, step_size * penalties
            )
        fitted_weights = [
            models.weights.get(str(i), np.zeros(2))[model_idx] for i in range(600)
        ]
        assert loss(
            np.array([models.bias[model_idx], *fitted_weights])
        ) == pytest.approx(loss(reference_weights), rel=0.01)
        assert min(fitted_weights[:10]) > 0 > np.mean(fitted_weights[10:20])


def test_learns_large_toxic_vocabulary(spark):
    rng = random.Random(6)
    insults = ["".join(rng.choices("aeinorstld", k=8)) for _ in range(1000)]
    texts = [
        random_words(i, 20) + [rng.choice(insults)] * (i % 3 > 0) for i in range(16_000)
    ]
    labels = make_df(
        spark, "doc_id long, label int", [(i, i % 3 and 1) for i in range(16_000)]
    )
    docs = documents(spark, [text[-20:] for text in texts])
    chain = toxicity.fit_chain(docs, labels.where(f"NOT {HOLDOUT_FILTER}"), ["label"])
    predictions = toxicity.score_chain(docs, chain)
    assert min(precision_and_recall(predictions, "label", "doc_id % 3 > 0")) >= 0.9
