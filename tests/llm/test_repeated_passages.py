import random
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.support import collect_by_doc_id, create_documents_df, generate_text
from tests.support import assert_same_rows
from tierwise.llm.repeated_passages import (
    PassageDedupConfig,
    _find_duplicates_in_shards,
    remove_repeats,
)
from tierwise.llm.words import TokenizedTexts


def assert_equals_brute_force(spark, texts: dict, config: PassageDedupConfig) -> None:
    actual = collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts), config),
        "n_words",
        "n_removed",
        "kept_text",
    )
    for doc_id, expected_words in plain.remove_repeated_passages(
        texts, config.words
    ).items():
        n_words, n_removed, kept_text = actual[doc_id]
        assert plain.words(kept_text) == expected_words
        assert (n_words, n_words - n_removed) == (
            len(plain.words(texts[doc_id])),
            len(expected_words),
        )


def generate_repetitive_texts(seed: int) -> dict:
    """Generate texts from a tiny vocabulary so that short word windows repeat often."""
    rng = random.Random(seed)
    words = ["a", "b", "ab", "A", "é à", "\x00"]
    separators = [" ", "\n", " \t "]
    fragments = [word + separator for word in words for separator in separators]
    doc_ids = rng.sample(range(-99, 99), 60)
    return {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 40)))
        for doc_id in doc_ids
    }


@pytest.mark.parametrize(
    "windows",
    [
        PassageDedupConfig(4, 2),
        PassageDedupConfig(5, 1, 20),
        PassageDedupConfig(1, 1, 50),
    ],
)
def test_short_windows_match_brute_force(spark, large_scale, windows):
    assert_equals_brute_force(spark, generate_repetitive_texts(windows.words), windows)


def test_hash_collisions_do_not_affect_results_within_shard():
    texts = {
        doc_id: " ".join(plain.words(text))
        for doc_id, text in generate_repetitive_texts(9).items()
    }
    common_fields = {"variant": 0, "start": 0, "anchor": 0, "shards": 1}
    shard = pa.RecordBatch.from_pylist(
        [{"doc_id": n, "text": texts[n], **common_fields} for n in texts]
    )
    with patch.object(
        TokenizedTexts, "hashes", lambda tokenized: tokenized.heads(1) % 2
    ):
        (duplicate_spans,) = _find_duplicates_in_shards(4, [shard])
    remaining_words = {
        doc_id: dict(enumerate(plain.words(text))) for doc_id, text in texts.items()
    }
    for span in duplicate_spans.to_pylist():
        for position in range(span["start"], span["start"] + span["n_words"]):
            remaining_words[span["doc_id"]].pop(position, None)
    assert {
        n: list(words.values()) for n, words in remaining_words.items()
    } == plain.remove_repeated_passages(texts, 4)


def test_shared_passages_duplicates_and_repeated_words_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 12)
    long_text = generate_text(rng, 100_000)
    texts = [
        f"{generate_text(rng, 30)} {passage}\n{generate_text(rng, n % 25)}"
        for n in range(80)
    ]
    texts += [
        f"{generate_text(rng, 15)} {line} {generate_text(rng, 15)}" for _ in range(80)
    ]
    texts += [
        long_text,
        long_text[5_000:],
        "la " * 20,
        "li " * 21,
        "lo " * 9_000,
        "ha ho " * 11,
        None,
        "",
    ]
    rng.shuffle(texts)
    assert_equals_brute_force(
        spark, dict(enumerate(texts)), PassageDedupConfig(shard_stretches=16)
    )


def test_removes_passages_at_twenty_word_threshold_and_preserves_whitespace(spark):
    words = [f"w{i}" for i in range(20)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[1:]),
        3: f"Title\n\n{'  '.join(words)}\nThe\tend ",
    }
    assert collect_by_doc_id(
        remove_repeats(create_documents_df(spark, texts)), "removed_spans", "kept_text"
    ) == {
        1: ([], texts[1]),
        2: ([], texts[2]),
        3: ([(1, 21)], "Title\n\nThe\tend "),
    }


def test_duplicate_rows_do_not_self_match_and_null_id_rows_are_unchanged(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (2, "x y z w"),
        (None, "x y z"),
        (None, "x y z"),
    ]
    deduplicated_df = remove_repeats(
        create_documents_df(spark, rows), PassageDedupConfig(3, 2, 2)
    ).select("doc_id", "kept_text")
    assert_same_rows(deduplicated_df, [*rows[:2], (2, ""), *rows[3:]])
