import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkwrangle.llm import jobs
from sparkwrangle.llm.repeated_passages import remove_repeated_passages
from sparkwrangle.llm.suffix_sorting import multikey_quicksort
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_rows, sample_data_dir


def reference_repeated_passages(rows, length):
    """Remove repeated substrings by brute force, yielding ``(doc_id, byte count, span count, kept bytes)`` per row."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), kept_bytes


def test_report_matches_brute_force(spark, tmp_path):
    shared = prose(1, 200).encode("ascii", "ignore").decode()
    boundary_cases = [
        (2001, f"<{shared[:199]}>"),
        (2002, f"[{shared[:199]}]"),
        (2003, f"é{shared[300:500]}é"),
    ]
    boundary_cases += [
        (2004, shared[300:500]),
        (2005, f"©{shared[600:799]}"),
        (2006, f"é{shared[600:799]}"),
    ]
    intra_doc_cases = [
        (2007, "ab" * 100),
        (2008, "cd" * 101),
        (2009, prose(2, 50) + "-" + prose(2, 50)),
    ]
    rows = (
        read_table_rows(sample_data_dir("sf0.001"), "documents", "doc_id", "text")
        + boundary_cases
        + intra_doc_cases
    )
    rows += make_edge_case_documents()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, n_spans, kept_bytes in reference_repeated_passages(rows, 200)
    ]
    assert_rows(
        jobs.repeated_passage_report(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


@pytest.mark.parametrize(("length", "alphabet"), [(8, "abcd"), (19, "ab")])
def test_detects_repeated_substrings_in_random_text(spark, length, alphabet):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices(alphabet, k=rng.randint(0, 300)))) for i in range(60)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), min_bytes=length, buckets=16
    )
    assert_rows(
        result_df.withColumn("removed", F.size("removed")),
        list(reference_repeated_passages(rows, length)),
    )


@pytest.mark.parametrize(
    "sort_bytes", [1_000_000, 200], ids=["in memory", "block by block"]
)
def test_detects_duplicates_across_boundaries_within_common_passage(spark, sort_bytes):
    """Every substring extends past the common passage into the adjacent numbers, which only a few documents share."""
    common = "a passage that stands in all the texts"
    rows = [
        (i, f"{chr(0x400 + i)}{i // 2:03}{common}{i // 2:03}{i % 2}")
        for i in range(120)
    ]
    rows += [(i, f"{i:04}"[::-1] + f"{common}{i:04}") for i in range(120, 5000, 71)] + [
        (0, f"{common} again")
    ] * 9
    rows += [(i, f"{chr(i)}{common}{chr(i)}{i:03}") for i in range(58, 123)]
    length = len(common) + 4
    result_df = remove_repeated_passages(
        documents(spark, rows), min_bytes=length, buckets=40, sort_bytes=sort_bytes
    )
    assert_rows(
        result_df.withColumn("removed", F.size("removed")),
        list(reference_repeated_passages(rows, length)),
    )


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(8, 12))
def test_multikey_quicksort_sorts_and_reports_ties(text, length):
    substrings = [
        text[offset : offset + length] for offset in range(len(text) - length + 1)
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    order, is_tied = multikey_quicksort(
        data, np.arange(len(substrings)), np.array([len(substrings)]), length
    )
    assert [substrings[i] for i in order] == sorted(substrings)
    assert is_tied.tolist() == [
        substrings.count(substring) > 1 for substring in sorted(substrings)
    ]
