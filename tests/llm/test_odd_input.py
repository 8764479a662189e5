"""Edge-case input tests for every operator and pipeline stage."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    from_json,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    unhex,
)

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_arrow_table
from tierwise.llm.exact_copies import mark_exact_duplicates
from tierwise.llm.language import identify_language, train_dictionaries
from tierwise.llm.main_text import extract_main_text
from tierwise.llm.mixing import Mixture, mix_sources
from tierwise.llm.near_copies import group_near_duplicates
from tierwise.llm.personal_data import find_personal_data, fit_span_classifier
from tierwise.llm.quality import (
    fit_quality_model,
    score_quality,
    with_quality_statistics,
)
from tierwise.llm.queries import read_table
from tierwise.llm.repeated_passages import remove_repeats
from tierwise.llm.sentence_pieces import encode, load_transducer
from tierwise.llm.toxicity import fit_toxicity_model, score_toxicity
from tierwise.session import run_concurrently
from tierwise.sources.scratch import materialize

# Names of the operators' output and intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = """score Predicted kept keep_id group_size spans language fields variant verdict copies
    row rows repeats leaf stop epoch domain n_tokens n_words features fingerprint component_id group
    rest digit node count token_ids toxic quality summary_leaf summary_leaf_ a.b c`d""".split()


def judged(docs, labels):
    stats_df = with_quality_statistics(docs)
    return score_quality(stats_df, fit_quality_model(stats_df, labels))


OPERATORS = {
    "language": lambda docs, _: identify_language(docs, train_dictionaries(docs)),
    "personal data": lambda docs, _: find_personal_data(
        docs, fit_span_classifier(docs)
    ),
    "mixing": lambda docs, _: mix_sources(docs, Mixture(), tokens=lit(1)),
    "repeated passages": lambda docs, _: remove_repeats(docs),
    "pieces": lambda docs, _: encode(docs, load_transducer(docs.sparkSession)),
    "exact copies": lambda docs, _: mark_exact_duplicates(docs),
    "main text": lambda docs, _: extract_main_text(docs, html="text"),
    "toxicity": lambda docs, labels: score_toxicity(
        docs, fit_toxicity_model(docs, labels)
    ),
    "quality": judged,
    "near copies": lambda docs, _: group_near_duplicates(docs),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(1)
    duplicate_row = (5, generate_text(rng, 70), "aa", "src0", 1)
    rows = [
        (None, None, None, None, None),
        (None, duplicate_row[1], "aa", "src0", None),
        (1, None, "aa", "src1", 0),
        (2, "", None, "src1", 0),
        (3, " \n\t", "aa", None, 3),
        (-(2**63), generate_text(rng, 30_000, "bb"), "bb", "elsewhere", -1),
        (2**63 - 1, "\x00😀 a@b.cd " + "x" * 50_000, "", "", 0),
        (5, generate_text(rng, 70), "aa", "src0", 1),
        *[duplicate_row] * 3,
    ]
    labels = [(5, 1, 0), (5, 1, 0), (1, 0, 0), (None, 1, 1), (2, None, None)]
    path = tmp_path_factory.mktemp("odd corpus")
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), path / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, quality int, toxic int", labels),
        path / "labels.parquet",
    )
    return str(path)


@pytest.fixture(scope="module")
def tables(spark, folder):
    """Return three variants of the edge-case documents: as is, with conflicting columns, empty."""
    docs = read_table(spark, folder, "documents")
    # Add a synthetic row whose text is invalid UTF-8.
    invalid_utf8_df = docs.filter("doc_id = 3").withColumn(
        "text", unhex(lit("61FF20C3")).cast("string")
    )
    docs = materialize(docs.union(invalid_utf8_df))
    return (
        docs,
        docs.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)),
        docs.limit(0),
    )


def collect_operator_results(spark, tables, transform) -> list:
    def collect_result(docs):
        result_df = transform(docs)
        row_json = make_valid_utf8(to_json(struct("*")))
        rows = result_df.select(from_json(row_json, "map<string, string>")).collect()
        return result_df.dtypes, [row[0] for row in rows]

    return run_concurrently(
        spark, *[lambda docs=docs: collect_result(docs) for docs in tables]
    )


def assert_extra_columns_ignored(baseline, conflicting) -> None:
    columns = [name for name, _ in baseline[0]]
    assert sorted(
        repr([row.get(name) for name in columns]) for row in conflicting[1]
    ) == sorted(repr([row.get(name) for name in columns]) for row in baseline[1])
    assert len({name.lower() for name, _ in conflicting[0]}) == len(conflicting[0])
    assert all(
        row[name] == "extra"
        for row in conflicting[1]
        for name in row.keys() - set(columns)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(spark, folder, tables, name):
    labels = read_table(spark, folder, "labels")
    baseline, conflicting, empty = collect_operator_results(
        spark, tables, lambda docs: OPERATORS[name](docs, labels)
    )
    assert len(baseline[1]) == 12 and len(set(map(repr, baseline[1]))) == 10
    assert empty == (baseline[0], [])
    assert_extra_columns_ignored(baseline, conflicting)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("toxicity", [12]),
        ("exact_dedup", [9]),
        ("simhash_near_dedup", [8]),
        ("source_mixing", range(8, 17)),
        ("sentencepiece_encoding", [12]),
    ],
)
def test_stage_preserves_input_columns(spark, folder, tables, name, rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    baseline, conflicting, empty = collect_operator_results(
        spark, tables, lambda docs: stage(spark, docs, folder)
    )
    assert len(baseline[1]) in rows
    assert empty == (baseline[0], [])
    assert_extra_columns_ignored(baseline, conflicting)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert (baseline[0], conflicting[0]) == (tables[0].dtypes, tables[1].dtypes)
