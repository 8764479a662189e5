import random
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_arrow_table
from tierwise.llm.queries import read_table
from tierwise.sources.scratch import materialize


def test_each_stage_drops_only_expected_documents(spark, tmp_path, library):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 80) for doc_id in range(200)}
    # "grubwit" is a made-up insult used only for testing.
    toxic = {doc_id: f"{generate_text(rng, 80)} grubwit" for doc_id in range(200, 240)}
    uppercase_copies = {doc_id + 300: clean[doc_id].upper() for doc_id in range(10)}
    whitespace_variants = {
        doc_id + 400: clean[doc_id].replace(" ", "\n") for doc_id in range(10, 20)
    }
    texts = clean | toxic | uppercase_copies | whitespace_variants
    rows = [
        (n, text, "en", "src16" if n % 20 == 0 else "src0", len(text))
        for n, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(100, 230)]
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id bigint, toxic int", labels),
        tmp_path / "labels.parquet",
    )

    docs, stage_counts = read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        stage_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert Counter(texts.keys()) - stage_counts[0] == Counter(toxic.keys())
    assert stage_counts[0] - stage_counts[1] == Counter(range(10))
    assert stage_counts[1] - stage_counts[2] == Counter(whitespace_variants.keys())
    assert (
        stage_counts[3].keys() < stage_counts[2].keys()
        and stage_counts[3].total() == 160
    )
    assert all(
        count == (2 if doc_id % 20 == 0 else 1)
        for doc_id, count in stage_counts[3].items()
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in result) == stage_counts[3]
    assert all(row.token_ids == library.encode(texts[row.doc_id]) for row in result)
