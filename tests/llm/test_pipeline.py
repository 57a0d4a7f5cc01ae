from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from sparkwrangle.llm import jobs
from sparkwrangle.llm.documents import stage_with_cleanup
from sparkwrangle.session import changed_settings
from tests.llm.corpus import documents, make_edge_case_documents, prose, write_corpus
from tests.support import NO_BROADCAST_CONF, frame


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [(i, prose(i), "abc"[i % 3]) for i in range(80)] + [
        (80, prose(80, 3000), "a")
    ]
    # Simulate low-quality documents with synthetic all-caps text.
    low_quality = [
        (i, prose(i).upper().replace(" ", "!! "), "a") for i in range(100, 130)
    ]
    duplicates = [
        (200, prose(0).replace(" ", "\n"), "b"),
        (201, prose(80, 3000) + " ka", "b"),
    ]
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        (202, f"{prose(202)} {prose(500, 20)}", "c"),
        *make_edge_case_documents(),
    ]
    labels = [(doc_id, int(doc_id not in range(100, 130))) for doc_id, *_ in rows]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, prose(500, 20))]
    )
    expected_removals = [
        range(100, 130),
        [200, 9001, 9002, 9008, 9008, None],
        [201],
        [202],
    ]

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    with changed_settings(spark, NO_BROADCAST_CONF):
        for (name, run_stage), removed_ids in zip(
            corpus_pipeline.STAGES, expected_removals
        ):
            run_stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
            input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
            assert docs_df.schema == input_df.schema
            assert not Counter(docs_df.collect()) - Counter(input_df.collect())
            assert Counter(
                row.doc_id for row in input_df.exceptAll(docs_df).collect()
            ) == Counter(removed_ids), name
        mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, data_dir).collect()

    assert [row.moment for row in mixed_rows] == sorted(
        row.moment for row in mixed_rows
    )
    doc_counts = Counter((row.doc_id, row.text) for row in mixed_rows)
    assert max(doc_counts.values()) == 2 and set(doc_counts) <= {
        (row.doc_id, row.text) for row in docs_df.collect()
    }
    assert corpus_pipeline.run(spark, data_dir).collect() == mixed_rows


@pytest.mark.parametrize(
    "job",
    [
        jobs.contamination_report,
        jobs.document_likelihoods,
        jobs.exact_copy_groups,
        jobs.near_copy_groups,
        jobs.page_texts,
        jobs.personal_data_report,
        jobs.quality_scores,
        jobs.repeated_passage_report,
        jobs.secrets_report,
        jobs.source_mix,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert result_df.columns[0] in ("doc_id", "page_id") and result_df.collect() == []


def test_mix_sources_preserves_input_columns_and_overwrites_conflicting_ones(spark):
    rows = [(1, prose(1), "a", url, "mine") for url in ("x", "y")]
    docs_df = frame(
        spark, "doc_id long, text string, source string, url string, epoch string", rows
    )
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, "")
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        "url",
        "epoch",
        "words",
        "moment",
    ]
    assert sorted(row.url for row in mixed_df.collect() if row.epoch == 0) == ["x", "y"]


def test_stage_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    docs_df = documents(spark, [(1, "a"), (2, "a")])
    existing_paths = set(checkpoint_dir.glob("*"))
    deduplicated_df = stage_with_cleanup(
        spark, lambda: corpus_pipeline.remove_exact_copies(spark, docs_df, "")
    )
    assert (
        len(set(checkpoint_dir.glob("*")) - existing_paths) == 1
        and deduplicated_df.count() == 1
    )
