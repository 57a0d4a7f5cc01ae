from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from sparkwrangle.llm import jobs
from sparkwrangle.llm.curriculum import measure_documents, plan_curriculum
from sparkwrangle.session import changed_settings
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    tokenize,
    write_corpus,
)
from tests.support import NO_BROADCAST_CONF, assert_rows, frame, sample_data_dir

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sizes.total()
    while capped := [
        source
        for source in weights
        if budget * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped:
            targets[source] = 2.0 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_source_mix_matches_reference_targets(spark, tmp_path, corpus):
    rows = read_table_rows(
        sample_data_dir("sf0.01"), "documents", "doc_id", "text", "source"
    )
    if corpus == "odd":
        rows = [
            *make_edge_case_documents(),
            (1, "", "blank"),
            (2, "x", "😀"),
            (3, "x", "\uffee"),
            (3, "x", ""),
            *rows[:30],
        ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(tokenize(text))
    targets = reference_targets(sizes)

    mix = jobs.source_mix(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    expected = [
        (doc_id, len(tokenize(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows(mix.select(["doc_id", "size", "source_size", "target"]), expected)
    sampled_words = Counter()
    for row in mix.to_pylist():
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_sources_follow_schedule_regardless_of_partitioning(spark):
    weights = {"rising": [0.0, 4.0], "pausing": [3.0, 0.0, 0.0, 3.0], None: [1.0]}
    sources = [*weights, "unscheduled", "rising", "rising"]
    docs = documents(
        spark, [(i, prose(i, 1 + i % 9), sources[i % 6]) for i in range(1200)]
    )
    schedules = frame(spark, SCHEDULE_SCHEMA, list(weights.items()))
    plan = plan_curriculum(measure_documents(docs), schedules, max_repeats=3).collect()
    scheduled = [row for row in plan if row.words]
    assert scheduled == plan[: len(scheduled)] and [
        row.moment for row in scheduled
    ] == sorted(row.moment for row in scheduled)
    assert {row.source for row in scheduled} == set(weights)

    progress = np.linspace(0, 1, 100_001)
    for source, schedule in weights.items():
        cum_weights = np.cumsum(
            np.interp(progress, np.linspace(0, 1, len(schedule)), schedule)
        )
        cum_words = 0
        for row in (row for row in scheduled if row.source == source):
            expected_words = (
                row.target
                * np.interp(row.moment, progress, cum_weights)
                / cum_weights[-1]
            )
            assert abs(cum_words + row.words / 2 - expected_words) < 1
            cum_words += row.words

    with changed_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "3"}
    ):
        assert (
            plan_curriculum(
                measure_documents(docs.repartition(5)), schedules, max_repeats=3
            ).collect()
            == plan
        )


@pytest.mark.parametrize("weights", [None, [], [1.0, -1.0], [None], [float("nan")]])
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        plan_curriculum(
            measure_documents(documents(spark, [(1, "a", "s")])),
            frame(spark, SCHEDULE_SCHEMA, [("s", weights)]),
        )
