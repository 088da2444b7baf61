"""Test each corpus pipeline stage on the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from daytally.llm import queries
from daytally.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def test_each_stage_filters_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    clean = [
        (n, prose(n, 80, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["north", "south"] * 100)
    ]
    low_quality = [
        (300 + n, prose(300 + n, 80).replace(" ", "### "), "north", "s0")
        for n in range(30)
    ] + [(399, None)]
    foreign_language = [
        (
            400,
            " ".join(
                "".join(chr(0x4E00 + 5 * n + k) for k in range(5)) for n in range(80)
            ),
            None,
            "s1",
        )
    ]
    duplicates = [
        (500, clean[0][1], "north", "s2"),
        (501, f"{clean[1][1]} la", "south", None),
        clean[2],
    ]
    labels = [(row[0], int(row[0] < 300)) for row in clean + low_quality]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs_df, stage_ids = (
        with_conflicting_columns(
            documents(spark, clean + low_quality + foreign_language + duplicates),
            "kept",
            "score",
            "size",
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert (
            len(stage_ids) == 0
            or tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        stage_ids.append(
            sorted(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )

    assert stage_ids[:3] == [
        sorted(row[0] for row in rows)
        for rows in (clean + foreign_language + duplicates, clean + duplicates, clean)
    ]
    assert len(stage_ids[3]) == pytest.approx(1.5 * len(clean), abs=2) and set(
        Counter(stage_ids[3]).values()
    ) == {1, 2}
    assert (
        stage_ids[4] == stage_ids[3]
        and docs_df.filter("NOT round_trip OR n_tokens < 80").isEmpty()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(50, prose(1, 60), "north", "s")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "kept",
        "rejected",
        "class_id",
        "copies",
        "weight",
        "ids",
    )
    assert 50 in {row.doc_id for row in stage(spark, docs_df, small_dir).collect()}


def test_empty_corpus_produces_empty_output(spark, small_dir, tmp_path):
    for table in ("documents", "labels"):
        queries.read_table(spark, small_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "round_trip",
        "ids",
    ]
