"""All names, addresses, numbers and keys in this file are synthetic test data."""

import random
from collections import Counter

import pytest

from tests.llm import plain
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tests.support import get_query_plan
from tierwise.llm.personal_data import (
    SpanClassifier,
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    mask_spans,
)
from tierwise.sources.scratch import materialize

FRAGMENTS = [
    *"0 1 25 255 256 007 . . - + @ _ ( ) a é 😀 \n".split(" "),
    *(
        " ",
        "a.b@c.de",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
    ),
]


def detect_spans(spark, texts, classifier=SpanClassifier()) -> list[list]:
    spans_by_doc = collect_by_doc_id(
        find_personal_data(create_documents_df(spark, enumerate(texts)), classifier),
        "spans",
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def test_validated_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3_000)
    ]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "é x@y.org, " * 5_000,
    ]
    for text, spans in zip(texts, detect_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.is_certain
        ] == plain.find_validated_spans(text)
        assert all(text[span.start : span.end] == span.value for span in spans)


def test_long_character_runs_do_not_overflow_or_hide_later_matches(spark):
    runs = [
        "1" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 150_000,
        "+1" + "(" * 300_000,
    ]
    for spans in detect_spans(spark, [f"{run}; last@example.org" for run in runs]):
        assert "last@example.org" in [span.value for span in spans]


def test_labeler_votes_detect_unvalidated_pii_and_ignore_lookalikes(spark):
    cases = {
        "Dear Maria Okafor, welcome": [("person", "Maria Okafor")],
        "deliver to 12 Old Mill Road today": [("street_address", "12 Old Mill Road")],
        "my SSN is 123-45-6789": [("national_id", "123-45-6789")],
        "call (212) 555-0147": [("local_phone", "(212) 555-0147")],
        "IBAN DE00 1234 5678 9012 3456 78": [
            ("bank_account", "DE00 1234 5678 9012 3456 78")
        ],
        'set token = "0a1b2c3d4e5f" there': [("secret", "0a1b2c3d4e5f")],
        "visa card 4111 1111 1111 1112": [("possible_card", "4111 1111 1111 1112")],
        "phone +1 (212) 555-0147": [("phone", "+1 (212) 555-0147")],
        "order number 9807915762804490": [],
        "version 10.300.2.1, serial 000-00-0000": [],
        "The key: patience. Annabel Lee went to New York in 1999.": [],
    }
    actual = detect_spans(spark, list(cases))
    assert [[(span.kind, span.value) for span in spans] for spans in actual] == list(
        cases.values()
    )


def test_masking_handles_overlapping_spans(spark):
    texts = {1: "😀 10.0.0.1, a@10.0.0.2.org!", 2: "a@b.cd", 3: "nothing", 4: None}
    masked_df = mask_spans(
        find_personal_data(create_documents_df(spark, texts), SpanClassifier())
    )
    assert collect_by_doc_id(masked_df, "text") == {
        1: "😀 [ip], [email]!",
        2: "[email]",
        3: "nothing",
        4: "",
    }


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = random.Random(2)
    reliabilities = (0.95, 0.85, 0.75, 0.65, 0.55)
    vote_counts = Counter(
        tuple(
            label * (rng.random() < 0.7) * (1 if rng.random() < p else -1)
            for p in reliabilities
        )
        for label in (1, -1) * 20_000
    )
    assert estimate_reliabilities(list(vote_counts.items())) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_classifier_learns_context_not_covered_by_labelers(spark):
    rng = random.Random(3)
    valid = [
        f"{generate_text(rng, 3)} kreditka 4111111111111111 platit" for _ in range(100)
    ]
    invalid = [f"{generate_text(rng, 3)} zakaz 9{i:013} gotov" for i in range(100)]
    classifier = fit_span_classifier(
        create_documents_df(spark, enumerate(valid + invalid))
    )
    ambiguous_texts = [
        "kreditka 9111111111111112 platit",
        "zakaz 9111111111111112 gotov",
    ]
    assert [len(spans) for spans in detect_spans(spark, ambiguous_texts)] == [0, 0]
    assert [
        len(spans) for spans in detect_spans(spark, ambiguous_texts, classifier)
    ] == [1, 0]


def test_detection_plan_has_no_python_udf_or_shuffle(spark, capsys):
    docs = materialize(create_documents_df(spark, {1: "text"}))
    plan = get_query_plan(find_personal_data(docs, SpanClassifier()), capsys)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
