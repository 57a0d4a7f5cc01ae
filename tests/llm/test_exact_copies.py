import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from sparkwrangle.llm import jobs, jobs_sql
from sparkwrangle.llm.exact_copies import (
    Chunker,
    build_chunk_recipes,
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_reused_chunks,
)
from tests.llm.corpus import documents, make_edge_case_documents, prose, write_corpus
from tests.support import assert_rows, physical_plan, sample_data_dir


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_duplicate_groups_match_reference_sql(spark, tmp_path, corpus):
    rows = [
        *enumerate(
            ["a b", "ab", "a\n b", "a \tb", "a\xa0b", "A b", prose(9006, 60_000) + "!"]
        ),
        *make_edge_case_documents(),
    ]
    data_dir = (
        sample_data_dir("sf0.01")
        if corpus == "sample"
        else write_corpus(tmp_path, documents=rows)
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_rows(
            jobs.exact_copy_groups(spark, data_dir),
            connection.sql(jobs_sql.EXACT_DUPLICATE_GROUPS).fetchall(),
        )


def test_reconstructs_texts_from_recipes_and_chunk_store(spark):
    texts = {1: prose(1, 2000), 2: prose(2, 50) + prose(1, 2000), 3: ""}
    docs = documents(spark, list(texts.items()))
    chunker = Chunker(ignored=b"", mean_bytes=128)
    chunk_store = {
        row.chunk_id: row.chunk for row in build_chunk_store(docs, chunker).collect()
    }
    recipes = {
        row.doc_id: row.recipe for row in build_chunk_recipes(docs, chunker).collect()
    }
    assert {
        doc_id: b"".join(map(chunk_store.get, recipe)).decode()
        for doc_id, recipe in recipes.items()
    } == texts
    assert len(recipes[1]) > 50 and len(set(recipes[1]) - set(recipes[2])) <= 2


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, [(i, f"text {i % 600}") for i in range(700)])
    short_id_chunker = Chunker(id_bytes=2)
    assert (
        not build_chunk_store(docs, short_id_chunker).filter("NOT verified").isEmpty()
    )
    assert_rows(
        find_exact_duplicates(docs, short_id_chunker).select("doc_id", "keep_id"),
        [(i, i % 600) for i in range(700)],
    )


def test_finds_all_reused_chunks_with_few_false_positives(spark):
    texts = [prose(i, 600) for i in range(100)] + [
        prose(0, 600),
        f"{prose(200, 50)} {prose(1, 600)}",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    chunker = Chunker(mean_bytes=128)
    ref_counts = {
        row.chunk_id: row.uses for row in build_chunk_store(docs, chunker).collect()
    }
    candidates = {
        row.chunk_id: row.uses
        for row in find_reused_chunks(
            docs, build_chunk_recipes(docs, chunker), chunker
        ).collect()
    }
    reused = {chunk_id: count for chunk_id, count in ref_counts.items() if count > 1}
    assert len(reused) > 20 and reused.items() <= candidates.items()
    assert len(candidates) - len(reused) < 0.02 * len(ref_counts)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(
        spark,
        [
            (1, "a b", "y"),
            (1, "a b", "x"),
            (1, "a b", "x"),
            (0, "ab", "z"),
            (None, None, None),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert (
        physical_plan(deduped_df).count(") Exchange") == 1
    ), "only the repeated rows are shuffled"
    assert_rows(
        deduped_df.select("doc_id", "text", "source", "row"),
        [(1, "a b", "x", "row"), (None, None, None, "row")],
    )


def test_chunks_are_bounded_on_periodic_text():
    chunks = Chunker(mean_bytes=64).cut(b"ab" * 50_000)
    assert max(map(len, chunks)) <= 512 and len(chunks) < 250


def test_groups_match_reference_and_deduplication_avoids_text_shuffle(spark):
    rng, groups = random.Random(1), defaultdict(list)
    passages = [prose(seed, 400) for seed in range(3)]
    rows = [
        (i, rng.choice(["", " ", "\n\t"]).join(rng.choices(passages, k=i % 4)))
        for i in range(150)
    ]
    for doc_id, text in sorted(rows, key=lambda row: -len(row[1])):
        groups[hashlib.sha256("".join(text.split()).encode()).hexdigest()].append(
            doc_id
        )
    expected = [
        (i, ids[0], len(ids), i == ids[0], digest)
        for digest, ids in groups.items()
        for i in ids
    ]
    assert_rows(
        find_exact_duplicates(documents(spark, rows)).drop("text_hash"), expected
    )
    deduped_df = drop_exact_duplicates(documents(spark, rows))
    assert ") Exchange" not in physical_plan(deduped_df)
    assert_rows(deduped_df.select("doc_id"), [(ids[0],) for ids in groups.values()])
