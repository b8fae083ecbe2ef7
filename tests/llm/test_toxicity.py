"""Tests for the toxicity classifier chain on held-out rows. The toxic words below are synthetic."""

import numpy as np
import pytest

from revspine.llm import jobs
from revspine.llm.classifier_chain import (
    Features,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from revspine.llm.corpus import read_table
from revspine.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_words
from tests.support import collect_sorted_rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def example(number):
    is_insult = number % 5 == 0
    is_threat = number % 7 == 0
    words = (
        random_words(number, 10 + number % 200, 300)
        + ["Grümbler!"] * is_insult
        + ["(zapyou)"] * is_threat
    )
    return (number, " ".join(words)), (
        number,
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = zip(*map(example, range(600)))
    docs += ((600, None), (None, "grümbler"), docs[0])
    labels += (
        (600, 0, 0, 0),
        (601, 1, 1, 1),
        (None, 1, 1, 1),
        (1, None, 1, 1),
        labels[0],
    )
    return train_toxicity(
        make_documents(spark, docs),
        make_documents(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
        max_examples=500,
    )


def test_predicts_every_category_for_unseen_texts(spark, model):
    docs, labels = zip(*map(example, range(1_000, 1_200)))
    scored_df = (
        make_documents(spark, docs)
        .select("doc_id", model.probabilities().alias("p"))
        .select("doc_id", "p.*")
    )
    assert [
        (doc_id, *map(round, scores))
        for doc_id, *scores in collect_sorted_rows(scored_df)
    ] == list(labels)


def test_keeps_edge_case_rows_and_drops_long_text_ending_in_toxic_word(spark, model):
    long_text = " ".join(random_words(1, 200_000))
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    docs_df = make_documents(
        spark, [*clean_rows, (60, long_text + " “GRÜMBLER”"), (None, "zapyou")]
    )
    assert collect_sorted_rows(
        drop_toxic(docs_df, model, ["toxic"])
    ) == collect_sorted_rows(make_documents(spark, clean_rows))


def test_drops_unseen_variants_of_toxic_word_with_short_stem(spark):
    docs = [
        (n, " ".join(random_words(n, 40, 300) + [f"grum{n}"] * (n % 5 == 0)))
        for n in range(300)
    ]
    labels_df = make_documents(
        spark, [(n, 0, 0, int(n % 5 == 0)) for n, _ in docs], LABELS_SCHEMA
    )
    model = train_toxicity(make_documents(spark, docs), labels_df, ["toxic"])
    unseen_docs = [
        (n, " ".join([*random_words(n, 40, 300), word]))
        for n, word in enumerate(["grumpish", "gruel"])
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents(spark, unseen_docs), model, ["toxic"]), "doc_id"
    ) == [(1,)]


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    docs = [
        (
            n,
            " ".join(
                random_words(n, 20 + n % 97, 300)
                + ["zap"] * {0: 3, 1: 1}.get(n % 10, 0)
            ),
        )
        for n in range(700)
    ]
    labels_df = make_documents(
        spark, [(n, 0, 0, int(n % 10 == 0)) for n in range(600)], LABELS_SCHEMA
    )
    model = train_toxicity(make_documents(spark, docs), labels_df, ["toxic"])
    filtered_df = drop_toxic(make_documents(spark, docs[600:]), model, ["toxic"])
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(600, 700) if n % 10
    ]


def test_model_trained_without_labels_drops_nothing(spark):
    docs_df = make_documents(spark, [(1, "grümbler")])
    untrained_model = train_toxicity(
        docs_df, make_documents(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert drop_toxic(docs_df, untrained_model, CATEGORIES).count() == 1


def test_out_of_fold_predictions_do_not_leak_labels():
    rows, labels = np.arange(60), np.arange(60) % 2
    one_hot_features = Features(rows, rows, np.ones(60), 60, 60)
    in_sample = predict_chain(
        one_hot_features,
        fit_chain(one_hot_features, labels[:, None], rows % 3, penalty=0.01),
    )[0]
    assert in_sample.round().tolist() == labels.tolist()
    assert set(
        predict_out_of_fold(one_hot_features, labels, rows % 3, penalty=0.01)
    ) == {0.5}


def test_chain_uses_previous_model_probability_as_feature():
    rows = np.arange(600)
    features = Features(rows, rows % 100, np.ones(600), 600, 100).with_column(
        np.ones(600)
    )
    first_weights, second_weights = fit_chain(
        features, np.stack([rows % 2] * 2, axis=1), rows // 200, penalty=0.2
    )
    assert len(second_weights) == len(first_weights) + 1
    assert (
        second_weights[-1] > 5
        and np.abs(second_weights[:100]).sum() < np.abs(first_weights[:100]).sum() / 10
    )


def test_default_model_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    model = jobs.train_default_toxicity_model(
        docs_df, labels_df.filter("doc_id % 4 > 0")
    )
    held_out_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    toxic, score = np.array(
        collect_sorted_rows(
            held_out_df.select("toxic", model.probabilities()["toxic"].alias("score"))
        )
    ).T
    assert (score[toxic == 1] > 0.5).mean() >= 0.9
    assert (score[toxic == 0] > 0.5).mean() <= 0.01
