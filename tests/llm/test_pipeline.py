"""Each stage's output is passed to the next stage. The injected texts and addresses are synthetic test data."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchloom.llm.mixing import cyclic_weights, mix
from matchloom.session import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.llm.test_packing import expected_pieces, unpack_pieces
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_passes_its_output_to_the_next(spark, tiny_feeds, tmp_path):
    packed_df = corpus_pipeline.run(spark, tiny_feeds, str(tmp_path))
    filtered, deduplicated, redacted, mixed = (
        pq.read_table(tmp_path / name).sort_by("doc_id").to_pydict()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        tuple(stage) == corpus_pipeline.DOCUMENT_COLUMNS
        for stage in (filtered, deduplicated, redacted, mixed)
    )

    texts = dict(read_sample_rows("documents", "doc_id", "text", scale="sf0.001"))
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.001"))
    clean_ids = {
        doc_id
        for doc_id, label in labels.items()
        if label and len(split_words(texts[doc_id])) >= 50
    }
    assert len(clean_ids - set(filtered["doc_id"])) <= 0.05 * len(clean_ids) and len(
        filtered["doc_id"]
    ) < len(texts)
    assert set(deduplicated["doc_id"]) < set(filtered["doc_id"]) and len(
        set(deduplicated["text"])
    ) == len(deduplicated["text"])
    assert (
        redacted["doc_id"] == deduplicated["doc_id"]
        and redacted["text"] != deduplicated["text"]
    )
    assert not any(
        re.search(r'@|(password=|token = ")\w', text) for text in redacted["text"]
    )
    assert redacted["n_chars"] == list(map(len, redacted["text"]))
    assert (
        set(mixed["text"]) <= set(redacted["text"])
        and max(Counter(mixed["doc_id"]).values()) == 2
    )
    assert len(split_words(" ".join(mixed["text"]))) == pytest.approx(
        1.5 * len(split_words(" ".join(redacted["text"]))), rel=0.05
    )

    docs_df = spark.read.parquet(str(tmp_path / "pii_redaction"))
    expected_order = [
        doc_id
        for _, doc_id in collect_sorted_rows(
            mix(docs_df, cyclic_weights(docs_df, (3, 1, 2))), "position", "doc_id"
        )
    ]
    assert (
        pq.read_table(tmp_path / "source_mixing")["doc_id"].to_pylist()
        == expected_order
    )
    pieces = list(expected_pieces(zip(mixed["doc_id"], mixed["text"]), 2048))
    sequences = packed_df.collect()
    assert Counter(unpack_pieces(sequences)) == Counter(
        (*piece[:2], piece[-1]) for piece in pieces
    )
    assert max(len(row.token_ids) for row in sequences) == 4 * 2048
    assert len(sequences) <= sum(piece[3] for piece in pieces) / 2048 + 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tiny_feeds, name, stage):
    rows = [
        (*row, None, None, None) for row in make_edge_case_documents(long_words=3000)
    ]
    rows += [(20, f"{make_random_text(90, 20)} a@example.com", "en", "web", 5)] * 2
    result_df = materialize(
        stage(
            spark,
            with_colliding_columns(make_documents_df(spark, rows, SCHEMA), ["draw"]),
            tiny_feeds,
        )
    )
    empty_result_df = stage(spark, make_documents_df(spark, [], SCHEMA), tiny_feeds)
    assert (
        empty_result_df.schema.simpleString() == result_df.schema.simpleString()
        and empty_result_df.collect() == []
    )
    if "doc_ids" in result_df.columns:
        result_df = result_df.withColumn("doc_id", F.explode("doc_ids"))
    id_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    )
    checks_by_stage = {
        "quality_rules": not id_counts.keys() & {1, 2, 3, 4, 9},
        "simhash_near_dedup": (
            id_counts[1],
            id_counts[2],
            id_counts[6],
            id_counts[7],
            id_counts[20],
        )
        == (1, 0, 1, 2, 1),
        "pii_redaction": id_counts == Counter(row[0] for row in rows),
        "source_mixing": (id_counts[1], id_counts[20]) == (0, 4),
        "best_fit_packing": (id_counts[1], id_counts[6], id_counts[None]) == (1, 2, 2)
        and id_counts[-8] > 1,
    }
    assert checks_by_stage[name]
