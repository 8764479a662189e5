import random
import re
from collections import defaultdict
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest

from tests.llm import plain
from tests.llm.support import collect_by_doc_id, create_documents_df
from tests.support import assert_same_rows, create_materialized_df
from tierwise.llm import exact_copies
from tierwise.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tierwise.operators import joins


def expected_groups(texts: dict) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[plain.ascii_lower(text)].append(doc_id)
    return {
        own: (max(ids), len(ids), own == max(ids))
        for ids in groups.values()
        for own in ids
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_groups_equal_those_of_a_dictionary_over_many_passes(
    spark, large_scale, broadcast_bytes
):
    chance = random.Random(1)
    stems = ["", "ab" * 4, "é" * 9]
    texts = [
        chance.choice(stems) + "".join(chance.choices("aAéÉ", k=n % 4))
        for n in range(300)
    ]
    texts = dict(enumerate(texts + ["a third of all rows"] * 150 + [None], start=-20))
    with (
        patch.multiple(
            exact_copies, FIRST_DIGIT_BYTES=1, DIGIT_GROWTH=3, MAX_DIGIT_BYTES=11
        ),
        patch.object(joins, "MAX_BROADCAST_FILE_BYTES", broadcast_bytes),
    ):
        marked = mark_exact_duplicates(create_documents_df(spark, texts))
    assert collect_by_doc_id(
        marked, "keep_id", "group_size", "kept"
    ) == expected_groups(texts)


def test_only_the_case_of_ascii_letters_is_ignored_however_long_the_text(spark):
    long = "word " * 300_000
    cases = [
        "Éa",
        "éa",
        "ÉA",
        "a b",
        "a  b",
        "a b ",
        "K",
        "K",
        long + "x",
        long + "y",
        long + "X",
    ]
    texts = dict(enumerate([*cases, None, ""]))
    found = collect_by_doc_id(
        mark_exact_duplicates(create_documents_df(spark, texts)),
        "keep_id",
        "group_size",
        "kept",
    )
    assert found == expected_groups(texts)
    assert [doc_id for doc_id in sorted(found) if not found[doc_id][2]] == [0, 8, 11]


def test_repeated_rows_shared_ids_and_missing_ids(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (1, "b"), (None, "a"), (None, "a")]
    assert_same_rows(
        mark_exact_duplicates(create_documents_df(spark, rows)),
        [(1, "a", 2, 3, False), (1, "b", 1, 1, True)]
        + [(2, "a", 2, 3, True), (None, "a", None, 1, True)] * 2,
    )
    assert_same_rows(drop_exact_duplicates(create_documents_df(spark, rows)), rows[2:])


def test_the_caller_chooses_what_counts_as_equal(spark):
    docs = create_documents_df(spark, {1: "a", 2: "A", 3: "a"})
    assert_same_rows(
        drop_exact_duplicates(docs, normalise=lambda text: text), [(2, "A"), (3, "a")]
    )


def test_verdicts_are_joined_back_without_shuffling_texts_that_nobody_reads(
    spark, large_scale
):
    docs = create_materialized_df(
        spark, "doc_id bigint, text string", [(1, "a"), (2, "a"), (3, "b")]
    )
    with patch.object(joins, "MAX_BROADCAST_FILE_BYTES", 0):
        verdicts = mark_exact_duplicates(docs).drop("text")
    with redirect_stdout(StringIO()) as plan:
        verdicts.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput (.*)", plan.getvalue())
    assert shuffled and not any("text" in columns for columns in shuffled)
    assert collect_by_doc_id(verdicts, "keep_id") == {1: 2, 2: 2, 3: 3}
