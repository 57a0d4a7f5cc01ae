"""All passwords and keys in this module are synthetic test data."""

import hashlib
import math
import random
import re
import statistics
import time
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyspark
import pytest

from sparkwrangle.llm import jobs, secret_scan
from sparkwrangle.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_values,
    to_symbols,
)
from sparkwrangle.llm.secret_scan import find_secrets, benjamini_hochberg_threshold
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_rows, sample_data_dir

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = ["Token", "API_KEY", "apikey", "ſecret", "passwd", "=", ":", " ", '"', "'"]
    parts += ["AKIA", "X7" * 4, "0a" * 6, "😀", "b"]
    texts = ["".join(rng.choices(parts, k=100)) for _ in range(200)]
    texts += [
        "token=token:abcdefgh",
        "secret=12345 secret=123456",
        "0f" * 100_000,
        "token" + " " * 100_000,
    ]
    rows = [*enumerate(texts, 2000), *make_edge_case_documents()]
    rows += read_table_rows(sample_data_dir("sf0.01"), "documents", "doc_id", "text")
    expected = [(doc_id, reference_spans(text or "")) for doc_id, text, *_ in rows]

    def summarize_spans(spans):
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    report = jobs.secrets_report(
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
    assert not any(
        reported_spans[doc_id] for doc_id, spans in expected[len(texts) :] if not spans
    )


def test_detects_random_keys_and_ignores_long_words(spark):
    rng = random.Random(1)
    formats = [
        ("hex", 20),
        ("upper_hex", 32),
        ("base32", 26),
        ("base62", 24),
        ("base64", 44),
        ("base64url", 300),
    ]
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=length))
        for name, length in formats
        for _ in range(30)
    ]
    words = [re.sub("[^a-z]", "", prose(i, 20))[: 20 + i % 15] for i in range(300)]
    words += [
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/lib/python3/site-packages",
        "0123456789" * 3,
        "ab" * 20,
    ]
    words += [
        "Donaudampfschifffahrtsgesellschaft",
        "MAXIMUM_CONNECTION_POOL_SIZE",
        "a-very-long-title-of-a-blog-post",
    ]
    texts = [
        f"{prose(i, 100)} {token} 😀"
        for i, token in enumerate(keys + words + words[:5] * 40)
    ]
    rows = find_secrets(documents(spark, list(enumerate(texts)))).collect()
    detected = {
        texts[row.doc_id][token.start : token.end]
        for row in rows
        for token in row.random_tokens
    }
    assert len(detected & set(keys)) >= 0.95 * len(keys)
    assert not detected & set(words)


def random_tokens(spark, texts):
    rows = find_secrets(documents(spark, list(enumerate(texts)))).collect()
    return [
        texts[row.doc_id][token.start : token.end]
        for row in rows
        for token in row.random_tokens
    ]


@pytest.mark.parametrize(("n_keys", "n_names"), [(1, 1), (10, 3000)])
def test_detects_keys_among_identifiers_with_same_encoding_and_length(
    spark, n_keys, n_names
):
    # The keys and identifiers are synthetic test data.
    rng = random.Random(2)
    keys = ["".join(rng.choices(ENCODINGS["base62"], k=40)) for _ in range(n_keys)]
    identifiers = [f"assessSessionAddressesAndResetEntries{i}" for i in range(n_names)]
    assert {infer_encoding(token) for token in keys + identifiers} == {"base62"}
    texts = [f"{prose(i, 100)} {key} and again {key}" for i, key in enumerate(keys)]
    texts[0] += f" {prose(50, 5000)} {' '.join(identifiers)}"
    assert sorted(random_tokens(spark, texts)) == sorted(keys * 2)


def test_detects_keys_in_paths_that_match_no_encoding(spark):
    # The keys, paths and URLs are synthetic test data.
    rng = random.Random(3)
    key_parts = [
        ["".join(rng.choices(ENCODINGS["base62"], k=12)) for _ in range(3)]
        for _ in range(4)
    ]
    keys = [
        separator.join(parts) for separator, parts in zip(["", "", "-", "/"], key_parts)
    ]
    paths = [
        "my-app/hooks/{}",
        "https://example.com/deploy_{}/run",
        "my-app/hooks/{}/run",
        "signing_{}",
    ]
    texts = [
        f"{prose(i, 100)} 😀 {path.format(key)} ."
        for i, (path, key) in enumerate(zip(paths, keys))
    ]
    detected = random_tokens(
        spark,
        [
            *texts,
            f"{prose(9, 100)} /usr/local/lib/python3/site-packages/internationalisation",
        ],
    )
    assert sorted(detected) == sorted(keys)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_randomness_tests_rarely_reject_random_strings(encoding):
    symbols = np.random.default_rng(0).integers(
        len(ENCODINGS[encoding]), size=(4000, 40)
    )
    p_values = randomness_p_values(symbols, encoding)
    assert 0.02 < (p_values < 0.05).mean() < 0.12 and 0.4 < np.median(p_values) < 0.65


@pytest.mark.parametrize(
    "token", ["0123456789abcdef" * 3, "08192a3b4c5d6e7f" * 3, "deadbeef" * 5, "a" * 40]
)
def test_randomness_tests_reject_sequential_alternating_and_skewed_strings(token):
    assert infer_encoding(token) == "hex"
    assert randomness_p_values(to_symbols(token, "hex")[None, :], "hex")[0] < 1e-3


def test_threshold_matches_benjamini_hochberg_on_unbinned_p_values():
    rng = np.random.default_rng(0)
    for _ in range(50):
        token_counts, decoy_counts = (
            rng.integers(0, 4, 61),
            rng.integers(0, 3, 61) * np.arange(61) ** 2,
        )
        levels = np.repeat(np.arange(61), token_counts)
        p_values = [
            (1 + decoy_counts[: level + 1].sum()) / (1 + decoy_counts.sum())
            for level in levels
        ]
        n_discoveries = max(
            (
                rank
                for rank, p in enumerate(p_values, 1)
                if p <= 0.05 * rank / len(levels)
            ),
            default=0,
        )
        assert (
            levels <= benjamini_hochberg_threshold(token_counts, decoy_counts, 0.05)
        ).sum() == n_discoveries


def test_rarely_flags_real_code_identifiers_and_detects_key_in_url(spark):
    code = " ".join(
        file.read_text() for file in sorted(Path(pyspark.__file__).parent.rglob("*.py"))
    )
    identifiers = sorted(
        set(re.findall(r"\b[A-Za-z][a-z]+[A-Z_]\w{17,}\b", code, re.ASCII))
    )
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(ENCODINGS[name], k=n))
        for name in ("base62", "base64url")
        for n in range(22, 62)
    ]
    url = f"https://example.com/services/incoming/webhooks/production/{keys[10]}"
    detected = random_tokens(spark, [*identifiers, *keys[:10], url, *keys[11:]])
    assert len(identifiers) > 500 and keys[10] in detected
    assert len(set(detected) & set(keys)) >= 0.9 * len(keys)
    assert sum(
        not any(token in key for key in keys) for token in detected
    ) <= 0.02 * len(detected)


def test_scores_long_digest_list_within_time_limit():
    digests = "\n".join(
        hashlib.sha1(bytes(str(i), "ascii")).hexdigest() for i in range(20_000)
    )
    start = time.process_time()
    ([scored_tokens],) = secret_scan._score_texts(pa.array([digests.encode()]))
    assert len(scored_tokens) == 20_000 and time.process_time() - start < 3


def test_randomness_p_values_match_reference_formulas():
    rng = random.Random(6)
    normal_sf = lambda z: statistics.NormalDist().cdf(-z)
    for n in range(20, 60):
        digits = [rng.randrange(10) for _ in range(n)]
        chi_squared = sum(
            (Counter(digits)[digit] - n / 10) ** 2 / (n / 10) for digit in range(10)
        )
        mixed_pairs = 2 * sum(d > 4 for d in digits) * sum(d < 5 for d in digits)
        runs = 1
        runs += sum((a > 4) != (b > 4) for a, b in pairwise(digits))
        correlation = statistics.correlation(digits, digits[1:] + digits[:1])
        p_values = [
            normal_sf(((chi_squared / 9) ** (1 / 3) - 1 + 2 / 81) / math.sqrt(2 / 81)),
            2
            * normal_sf(
                abs(runs - 1 - mixed_pairs / n)
                / math.sqrt(mixed_pairs * (mixed_pairs - n) / (n * n * (n - 1)))
            ),
            2
            * normal_sf(
                abs(correlation * (n - 1) + 1) / math.sqrt(n * (n - 3) / (n + 1))
            ),
        ]
        neg_log_p = -math.log(math.prod(p_values))
        expected = math.prod(p_values) * (1 + neg_log_p + neg_log_p**2 / 2)
        assert randomness_p_values(np.array([digits]), "decimal")[0] == pytest.approx(
            expected
        )
