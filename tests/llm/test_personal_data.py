"""All addresses and numbers in this module are synthetic test data."""

import hashlib
import random
import re
from collections import defaultdict

from sparkwrangle.llm import jobs
from sparkwrangle.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_rows, sample_data_dir


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    rules = [
        (kind, *rule)
        for kind, rule in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, check in rules
        for m in re.finditer(pattern, text)
        if check(m[0])
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a",
        "é😀",
        "@",
        "x.y",
        ".",
        "_",
        "+",
        "+1",
        " ",
        "-",
        "(",
        ")",
        "0",
        "25",
        "256",
        "1.2",
        "4111 1111",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=120)) for _ in range(300)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@example.com",
        "0000000000001.2.3.4.5.6.7.8 99999999999.1.1.1",
    ]
    texts += [
        "+4111111111111111",
        "1 " * 100_000 + "1a",
        "a@b" + ".c" * 50_000,
        "me@example.org 10.0.0.1, " * 3000,
    ]
    rows = [*enumerate(texts, 2000), *make_edge_case_documents()]
    rows += read_table_rows(sample_data_dir("sf0.01"), "documents", "doc_id", "text")
    expected = [(doc_id, reference_spans(text or "")) for doc_id, text, *_ in rows]

    def summarize_spans(spans):
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    report = jobs.personal_data_report(
        spark, write_corpus(tmp_path, documents=rows)
    ).toArrow()
    assert_rows(
        report.drop_columns("spans"),
        [(doc_id, *summarize_spans(spans)) for doc_id, spans in expected],
    )
    reported_spans = dict(
        zip(report["doc_id"].to_pylist(), report["spans"].to_pylist())
    )
    assert all(
        set(spans) <= set(reported_spans[doc_id].split(","))
        for doc_id, spans in expected
    )
    assert all(
        reported_spans[doc_id] == ",".join(spans)
        for doc_id, spans in expected[len(texts) :]
    )


def test_trust_propagates_iteratively_from_seeds_to_unseen_identifiers(spark):
    local_numbers = [f"030 {5550 + i}-{10 + i}" for i in range(12)]
    sentences = [f"call me on +49 30 5550 {1000 + i}" for i in range(90)]
    sentences += [f"call me on {number}" for number in local_numbers] + [
        f"our hotline {number}" for number in local_numbers
    ]
    sentences += ["our hotline 0800-FLOWERS-1."] + [
        f"as of version 10.{i}.155" for i in range(20)
    ]
    sentences += ["by chance +49 30 5550 1000"] * 50 + ["by chance AB-12345"]
    texts = [
        f"{prose(i, 5)} {sentence} {prose(-i, 5)}"
        for i, sentence in enumerate(sentences, 1)
    ]
    docs_df = documents(spark, list(enumerate(texts)))

    def discover_identifiers(iterations):
        rows = find_personal_data(docs_df, iterations=iterations).collect()
        assert all(
            len(row.spans) == len(row.rule_spans) + len(row.discovered) for row in rows
        )
        return {
            (texts[row.doc_id][hit.start : hit.end], hit.resembles)
            for row in rows
            for hit in row.discovered
        }

    assert discover_identifiers(1) == {(number, "phone") for number in local_numbers}
    assert discover_identifiers(3) == {
        (number, "phone") for number in [*local_numbers, "0800-FLOWERS-1"]
    }


def test_trust_matches_reference_propagation_regardless_of_context_spacing(spark):
    rng = random.Random(4)
    contexts = [("call", "me"), ("ring", "me"), ("our", "line"), ("as", "of")]
    seeds = [f"+49 30 5550 {1000 + i}" for i in range(60)]
    unseen = [f"AB-{10000 + i}" for i in range(30)]
    mentions = [
        (*rng.choice(contexts[:3]), seed, rng.choice(["now", "today"]))
        for seed in seeds
    ]
    mentions += [
        (*rng.choice(contexts[1:]), entity, rng.choice(["now", "later"]))
        for entity in unseen
    ]
    texts = [
        f"{left2} {left1}{' ' * rng.choice([1, 50, 500])}{entity} {right1}"
        for left2, left1, entity, right1 in mentions
    ]

    graph, trust = defaultdict(set), dict.fromkeys(seeds, 1.0)
    for left2, left1, entity, right1 in mentions:
        for pattern in (f"{left1} _", f"{left2} {left1} _", f"{left1} _ {right1}"):
            graph[pattern].add(entity)
    for _ in range(4):
        scores = {
            pattern: sum(trust.get(x, 0) for x in entities) / (len(entities) + 3)
            for pattern, entities in graph.items()
        }
        best_scores = {
            entity: max(
                score for pattern, score in scores.items() if entity in graph[pattern]
            )
            for entity in unseen
        }
        trust |= {
            entity: score for entity, score in best_scores.items() if score >= 0.6
        }

    expected = [
        (i, trust[entity])
        for i, (_, _, entity, _) in enumerate(mentions)
        if 0 < trust.get(entity, 0) < 1
    ]
    assert 5 < len(expected) < len(unseen)
    entity = find_personal_data(documents(spark, list(enumerate(texts))), iterations=4)
    assert_rows(entity.selectExpr("doc_id", "explode(discovered.trust)"), expected)
