import random
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tests.support import create_df
from tierwise.llm import toxicity
from tierwise.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults and groups. Each insult is toxic only when paired with its target group.
OFFENSIVE = {("grubby", "martians"), ("slimy", "venusians")}
PAIRS = [
    (insult, group)
    for insult in ("grubby", "slimy")
    for group in ("martians", "venusians")
]


@pytest.fixture(scope="module")
def corpus(spark):
    rng, texts = random.Random(1), {}
    for doc_id in range(800):
        insult, group = PAIRS[doc_id % 4]
        texts[doc_id] = (
            f"{generate_text(rng, 8)} {insult}, {generate_text(rng, 8)} “{group.title()}”!"
        )
    labels = {doc_id: int(PAIRS[doc_id % 4] in OFFENSIVE) for doc_id in texts}
    return create_documents_df(spark, texts), labels


def held_out_accuracy(spark, corpus, config: TrainingConfig) -> float:
    docs, labels = corpus
    model = fit_toxicity_model(
        docs, create_df(spark, LABELS_SCHEMA, list(labels.items())[:600]), config
    )
    predicted = collect_by_doc_id(score_toxicity(docs, model), "predicted")
    return np.mean([predicted[doc_id] == labels[doc_id] for doc_id in range(600, 800)])


def test_learns_term_interactions_when_single_terms_are_uninformative(spark, corpus):
    no_feature_selection = {"min_evidence": -1, "max_terms": 20_000}
    assert (
        held_out_accuracy(spark, corpus, TrainingConfig(**no_feature_selection)) > 0.95
    )
    assert (
        held_out_accuracy(spark, corpus, TrainingConfig(rank=0, **no_feature_selection))
        < 0.65
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return documents and labels where only texts with both an insult and a group are toxic."""
    rng = random.Random(2)
    suffixes = ["grubby martians", "grubby", "martians", "", "", ""]
    texts = {
        doc_id: f"{generate_text(rng, 40)} {suffixes[doc_id % 6]}"
        for doc_id in range(600)
    }
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in texts]
    edge_case_labels = [labels[0], (None, 1), (7, None), (9999, 1)]
    return create_documents_df(spark, texts), create_df(
        spark, LABELS_SCHEMA, labels + edge_case_labels
    )


def test_detects_insult_and_group_at_any_distance(spark, examples):
    filler = generate_text(random.Random(3), 200_000)
    texts = [
        f"GRUBBY {filler} Martians.",
        f"grubby {filler}",
        "martians",
        None,
        "",
        "?!",
    ]
    docs = create_documents_df(spark, enumerate(texts))
    model = fit_toxicity_model(*examples)
    scored = collect_by_doc_id(score_toxicity(docs, model), "predicted", "score")
    assert [scored[doc_id][0] for doc_id in range(6)] == [1, 0, 0, 0, 0, 0]
    assert 0 < scored[3][1] == scored[4][1] == scored[5][1]
    assert sorted(collect_by_doc_id(drop_toxic(docs, model), "text")) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "kinds",
    [
        pytest.param([(40, 3, 1), (40, 1, 0), (40, 1, 0), (40, 1, 0)], id="insistence"),
        pytest.param([(20, 1, 1), (600, 1, 0), (20, 0, 0), (600, 0, 0)], id="length"),
    ],
)
def test_term_weight_depends_on_term_frequency_and_document_length(spark, kinds):
    """Use a single filler word so that no other term leaks the document length."""
    texts, labels = {}, {}
    for doc_id in range(800):
        n_filler_words, n_insults, labels[doc_id] = kinds[doc_id % 4]
        texts[doc_id] = f"{doc_id} " + "la " * n_filler_words + "grubby " * n_insults
    assert (
        held_out_accuracy(
            spark, (create_documents_df(spark, texts), labels), TrainingConfig()
        )
        > 0.97
    )


def test_fit_respects_max_terms_and_is_independent_of_partitioning(examples):
    docs, labels = examples
    config = TrainingConfig(max_examples=200, max_terms=6, steps=50)
    model = fit_toxicity_model(docs, labels, config)
    repartitioned_model = fit_toxicity_model(
        docs.repartition(7), labels.repartition(2), config
    )
    assert len(model.terms) == 6
    assert np.array_equal(model.terms, repartitioned_model.terms) and np.array_equal(
        model.factors, repartitioned_model.factors
    )


def test_fit_respects_max_examples_with_duplicate_doc_ids(spark):
    docs = create_documents_df(spark, [(i % 2, f"text number {i}") for i in range(300)])
    with patch.object(toxicity, "_fit") as mock_fit:
        fit_toxicity_model(
            docs,
            create_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]),
            TrainingConfig(max_examples=20),
        )
    _, features, labels, _ = mock_fit.call_args.args
    assert len(features) == len(labels) == 20


def test_drops_nothing_when_trained_without_toxic_examples(examples):
    docs, labels = examples
    for training_labels in (labels.limit(0), labels.filter("toxic = 0")):
        assert (
            drop_toxic(docs, fit_toxicity_model(docs, training_labels)).count() == 600
        )
