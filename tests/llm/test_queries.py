"""Test the operators on the sample corpus with their production settings."""

import hashlib
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.support import collect_by_doc_id
from tests.support import assert_same_rows, rows_of
from tierwise.llm import definitions, queries
from tierwise.session import run_concurrently

ALL_QUERIES = [
    queries.document_languages,
    queries.personal_data_spans,
    queries.mixed_sources,
    queries.repeated_passage_cuts,
    queries.encoded_documents,
    queries.exact_copy_groups,
    queries.page_texts,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.near_copy_groups,
    corpus_pipeline.run,
]
QUERIES_WITH_SQL = [
    (queries.exact_copy_groups, definitions.EXACT_COPY_GROUPS_SQL),
    (queries.repeated_passage_cuts, definitions.REPEATED_PASSAGE_CUTS_SQL),
]


@pytest.fixture(scope="module")
def sql(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        yield lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def texts(sql) -> dict[int, str]:
    return dict(sql("SELECT doc_id, text FROM documents"))


@pytest.mark.parametrize(
    ("query", "statement"), QUERIES_WITH_SQL, ids=["exact copies", "repeated passages"]
)
def test_query_matches_reference_sql_after_shuffle_output_loss(
    spark, sample_dir, sql, query, statement
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: rows_of(query(spark, sample_dir)))
        for _ in range(3):
            wait([future], timeout=0.6)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(future.result(), sql(statement))


def test_empty_tables_return_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "pages"):
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")

    def count_rows(query) -> int:
        return len(query(spark, str(tmp_path)).collect())

    assert (
        run_concurrently(spark, *[partial(count_rows, query) for query in ALL_QUERIES])
        == [0] * 11
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir, sql):
    predicted = collect_by_doc_id(
        queries.document_languages(spark, sample_dir).filter("held_out"), "lang_pred"
    )
    expected = dict(sql("SELECT doc_id, lang FROM documents"))
    assert 0.2 < len(predicted) / len(expected) < 0.3
    assert sum(
        lang == expected[doc_id] for doc_id, lang in predicted.items()
    ) > 0.98 * len(predicted)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labeled_df = scored_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    confusion_matrix = {
        row[:2]: row[2]
        for row in rows_of(labeled_df.groupBy("toxic", "predicted").count())
    }
    assert confusion_matrix[1, 1] > 8 * max(
        confusion_matrix.get((1, 0), 0), confusion_matrix.get((0, 1), 0)
    )


def test_quality_verdicts_match_labels(spark, sample_dir, sql, texts):
    verdicts = {
        row[0]: row[1:] for row in rows_of(queries.quality_verdicts(spark, sample_dir))
    }
    assert {doc_id: row[:6] for doc_id, row in verdicts.items()} == {
        doc_id: plain.compute_rule_statistics(texts[doc_id]) for doc_id in texts
    }
    labels = [
        row
        for row in sql("SELECT doc_id, quality FROM labels")
        if not verdicts[row[0]][5]
    ]
    assert sum(verdicts[doc_id][6] == label for doc_id, label in labels) > 0.98 * len(
        labels
    )


def test_personal_data_counts_and_digests(spark, sample_dir, texts):
    rows = rows_of(queries.personal_data_spans(spark, sample_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        validated_spans = [
            ":".join(map(str, span))
            for span in plain.find_validated_spans(texts[doc_id])
        ]
        assert digest == hashlib.sha256(",".join(validated_spans).encode()).hexdigest()
        assert spans.startswith(",".join(validated_spans)) and sum(counts) == len(
            validated_spans
        )


def test_near_duplicate_groups_match_reference_implementation(spark, sample_dir, texts):
    actual = collect_by_doc_id(
        queries.near_copy_groups(spark, sample_dir), "fingerprint", "component_id"
    )
    assert all(
        actual[doc_id][0] == f"{plain.simhash(texts[doc_id]):016x}"
        for doc_id in range(50)
    )
    fingerprints = {doc_id: int(actual[doc_id][0], 16) for doc_id in texts}
    assert {
        doc_id: row[1] for doc_id, row in actual.items()
    } == plain.hamming_components(fingerprints, 3)


def test_mixture_matches_target_domain_shares(spark, sample_dir, texts):
    tokens_by_domain = dict(
        rows_of(
            queries.mixed_sources(spark, sample_dir).groupBy("domain").sum("n_tokens")
        )
    )
    token_budget = queries.MIXTURE.share * sum(
        len(plain.words(text)) for text in texts.values()
    )
    for domain, share in {"web": 0.5, "news": 0.3, "books": 0.2}.items():
        assert (
            share * token_budget
            <= tokens_by_domain[domain]
            < 1.2 * share * token_budget
        )


def test_encoded_documents_match_sentencepiece(spark, sample_dir, texts, library):
    actual = collect_by_doc_id(
        queries.encoded_documents(spark, sample_dir), "token_ids", "round_trip"
    )
    assert actual == {
        doc_id: (library.encode(text), True) for doc_id, text in texts.items()
    }


def test_page_texts_contain_content_without_markup(spark, sample_dir, sql):
    rows = queries.page_texts(spark, sample_dir).collect()
    assert len(rows) == len(sql("FROM pages"))
    assert all(0 < row.n_chars == len(row.text) for row in rows)
    assert not any(
        marker in row.text
        for row in rows
        for marker in ("<p>", "©", "track(", "margin:")
    )
