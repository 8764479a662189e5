import random

import pytest

from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from tests.support import create_df
from tierwise.llm.language import identify_language, train_dictionaries

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    langs = ["bb"] * 40 + ["aa"] * 30 + ["cc"] * 30
    rows = [
        (doc_id, generate_text(rng, 60, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    ignored_rows = [(200, None, "dd"), (201, "12 34", "dd"), (202, "kari tomu", None)]
    return create_df(spark, LABELLED_DOCS_SCHEMA, rows + ignored_rows)


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(labelled)


def test_identifies_unseen_texts_regardless_of_case_and_symbols(spark, dictionaries):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 20
    texts = [generate_text(rng, 25, lang) for lang in langs]
    texts[:6] = [text.upper().replace(" ", "!! ") for text in texts[:6]]
    result_df = identify_language(
        create_documents_df(spark, enumerate(texts)), dictionaries
    )
    assert collect_by_doc_id(result_df, "language") == dict(enumerate(langs))


def test_word_separators_do_not_affect_language_or_score(spark, dictionaries):
    text = generate_text(random.Random(6), 12, "cc")
    variants = [
        text.replace(" ", separator) for separator in (" ", " | ", "\r\n\t", " 12 -- ")
    ]
    result_df = identify_language(
        create_documents_df(spark, enumerate(variants)), dictionaries
    )
    assert len(set(collect_by_doc_id(result_df, "language", "score").values())) == 1


def test_uses_full_text_rather_than_prefix(spark, dictionaries):
    rng = random.Random(3)
    text = f"{generate_text(rng, 5_000, 'aa')} {generate_text(rng, 100_000, 'cc')}"
    assert (
        identify_language(create_documents_df(spark, {1: text}), dictionaries)
        .first()
        .language
        == "cc"
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    result_df = identify_language(
        create_documents_df(spark, enumerate([None, "", " \n", "1 + ② 😀"])),
        dictionaries,
    )
    assert set(
        collect_by_doc_id(result_df, "best_language", "score", "rejected").values()
    ) == {("und", 0.0, True)}


def test_tie_resolves_to_most_frequent_language_and_is_rejected(spark, dictionaries):
    assert list(dictionaries) == ["bb", "aa", "cc"]
    result_df = identify_language(
        create_documents_df(spark, {1: "Ωμέγα"}), dictionaries
    )
    prediction = collect_by_doc_id(
        result_df, "best_language", "score", "rejected", "language"
    )[1]
    assert prediction == ("bb", 0, True, "und")


def test_dictionaries_are_bounded_and_independent_of_partitioning(labelled):
    small_dictionaries = train_dictionaries(labelled, excerpts=5, excerpt_chars=20)
    assert all(
        0 < len(content.decode()) <= 5 * 22 for content in small_dictionaries.values()
    )
    assert (
        train_dictionaries(labelled.repartition(7), excerpts=5, excerpt_chars=20)
        == small_dictionaries
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(labelled, max_languages=2)


def test_trains_on_rows_with_null_ids(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, 12).replace(" ", "") for _ in range(2_000)]
    docs = create_df(
        spark, LABELLED_DOCS_SCHEMA, [(None, text, "aa") for text in texts]
    )
    assert len(train_dictionaries(docs, excerpts=5, excerpt_chars=20)["aa"]) == 5 * 22


def test_handles_single_language_and_empty_training_set(spark, labelled, dictionaries):
    docs = create_documents_df(spark, {1: generate_text(random.Random(4), 30, "aa")})
    assert identify_language(docs, {"aa": dictionaries["aa"]}).first().language == "aa"
    assert (
        identify_language(docs, train_dictionaries(labelled.limit(0))).first().language
        == "und"
    )
