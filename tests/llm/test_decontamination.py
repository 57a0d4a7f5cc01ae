"""Tests for benchmark decontamination. All questions defined here are synthetic."""

import random
import re

from sparkwrangle.llm import decontamination, jobs
from sparkwrangle.llm.decontamination import (
    LeakRule,
    describe_items,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_table_rows,
    create_table_df,
)
from tests.support import assert_rows, sample_data_dir

TEMPLATE = "{} walks {} {} to the market and gives {} {} apples. How many apples does {} have left after meeting {}?"
QUESTION = TEMPLATE.format("Alice", "3", "km", "Bob", "12", "Alice", "Bob")
INCONSISTENT_QUESTION = TEMPLATE.format(
    "Carol", "7", "miles", "Dan", "5", "Erin", "Carol"
)
SPEED_TEMPLATE = (
    "{} drives {} miles in {} hours and {} drives {} km in {} hours. Who is faster?"
)
BENCHMARK_ITEMS = [
    *[(1, QUESTION)] * 2,
    (2, prose(2, 40)),
    (3, "what colour are ripe bananas?"),
    (4, "yes or no"),
    (5, " ".join(map(str, range(100, 120)))),
    (6, "春眠不觉晓处处闻啼鸟"),
    (None, prose(9011)),
    (7, None),
    (8, ""),
]


def test_flags_copied_and_reparameterised_questions(spark):
    cases = [
        (QUESTION, [1], False),
        (QUESTION.upper().replace(" ", " \n"), [1], False),
        (
            TEMPLATE.format(
                "Mary Ann", "4.5", "miles", "Émile", "twenty five", "Mary Ann", "Émile"
            ),
            [1],
            True,
        ),
        (INCONSISTENT_QUESTION, [], False),
        ("Carol walks 7 miles to the market and buys bread.", [], False),
        (" ".join(prose(2, 40).split()[5:18]), [2], False),
        (" ".join(prose(2, 40).split()[5:17]), [], False),
        (f"What colour are ripe bananas {prose(2, 40)}", [2, 3], False),
        ("yes or no", [], False),
        (", ".join(map(str, range(100, 120))), [5], False),
        (" ".join(map(str, range(200, 220))), [], False),
        ("诗云：春眠不觉晓，处处闻啼鸟。", [6], False),
        (f"{prose(3, 60_000)} {QUESTION}", [1], False),
    ]
    rows = [
        (i, f"{prose(100 + i)}. {text} {prose(200 + i)}")
        for i, (text, *_) in enumerate(cases)
    ]
    expected = [
        (i, bool(ids), ids, is_variant) for i, (_, ids, is_variant) in enumerate(cases)
    ]
    expected += [
        (doc_id, text == prose(9011), [], False)
        for doc_id, text, _ in make_edge_case_documents()
    ] + expected[:1]
    docs = documents(spark, rows + make_edge_case_documents() + rows[:1])
    flagged_df = flag_contaminated(
        docs, create_table_df(spark, "benchmark", BENCHMARK_ITEMS)
    )
    assert_rows(flagged_df.drop("item_share"), expected)


def test_flags_slot_heavy_questions_but_not_slot_only_matches(spark):
    scores_template = (
        "Find the best player: {} 1, {} 2, {} 3, {} 4, {} 5, {} 6, {} 7, {} 8"
    )
    scores_variant = scores_template.format(*"Ida Jon Kim Lea Max Ned Oda Pia".split())
    items = [
        (1, SPEED_TEMPLATE.format("Tom", 60, 2, "Ann", 90, 3)),
        (2, scores_template.format(*"Abe Bea Cal Dot Eli Fay Gus Hal".split())),
    ]
    texts = [
        SPEED_TEMPLATE.format("Raj", 45, 4, "Mia", 70, 5),
        scores_variant,
        scores_variant.replace("Find", "we paid"),
    ]
    docs = documents(
        spark,
        [
            (i, f"{prose(i)} so {text} and {prose(50 + i)}")
            for i, text in enumerate(texts)
        ],
    )
    flagged_df = flag_contaminated(docs, create_table_df(spark, "benchmark", items))
    assert_rows(
        flagged_df,
        [
            (0, True, [1], 1.0, True),
            (1, True, [2], 1.0, True),
            (2, False, [], 0.0, False),
        ],
    )


def test_combines_partial_matches_across_insertions_and_deletions(spark):
    words = [f"word{letter}" for letter in "abcdefghijklmnopqrstuvwx"]
    first, second, third = (" ".join(words[start : start + 8]) for start in (0, 8, 16))
    prefix = " ".join(words[:12])
    suffix = " ".join(words[12:])
    phrase = "row your boat gently down the winding stream"
    variant = TEMPLATE.format("Carol", "7", "miles", "Dan", "5", "Carol", "Dan")
    cases = [
        (f"{prefix} extra {suffix}", [1], 1.0, False),
        (" ".join(words[:12] + words[13:]), [1], 23 / 24, False),
        (f"{first} extra {second} and some more {third}", [1], 1.0, False),
        (variant.replace("apples. How", "apples. So how"), [2], 1.0, True),
        (
            INCONSISTENT_QUESTION.replace("apples. How", "apples. So how"),
            [],
            0.0,
            False,
        ),
        (f"{QUESTION} and {INCONSISTENT_QUESTION}", [2], 1.0, False),
        (f"{prefix} {prose(7, 200)} {suffix}", [], 0.0, False),
        (phrase, [], 0.0, False),
        (f"{phrase} extra {phrase}", [3], 1.0, False),
    ]
    docs = documents(
        spark,
        [
            (i, f"{prose(i)} so {text} and {prose(50 + i)}")
            for i, (text, *_) in enumerate(cases)
        ],
    )
    benchmark = create_table_df(
        spark,
        "benchmark",
        [(1, f"{prefix} {suffix}"), (2, QUESTION), (3, f"{phrase} {phrase}")],
    )
    expected = [
        (i, bool(ids), ids, coverage, is_variant)
        for i, (_, ids, coverage, is_variant) in enumerate(cases)
    ]
    assert_rows(flag_contaminated(docs, benchmark), expected)


def test_drops_inconsistent_question_when_consistency_check_is_disabled(spark):
    docs = documents(
        spark, [(1, INCONSISTENT_QUESTION), (1, "same id"), (2, None), (2, None)]
    )
    clean_df = drop_contaminated(
        docs,
        create_table_df(spark, "benchmark", BENCHMARK_ITEMS),
        LeakRule(min_consistency=0),
    )
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [(1, "same id"), (2, None), (2, None)]
    )


def test_empty_benchmark_flags_no_documents(spark):
    flagged_df = flag_contaminated(
        documents(spark, [(1, QUESTION)]), create_table_df(spark, "benchmark", [])
    )
    assert_rows(flagged_df, [(1, False, [], 0.0, False)])


def test_sample_report_matches_substring_search(spark):
    def read_normalised_texts(table_name, id_column):
        rows = read_table_rows(sample_data_dir("sf0.01"), table_name, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.casefold())))
            for row_id, text in rows
        ]

    items = sorted(read_normalised_texts("benchmark", "item_id"))
    expected = [
        (doc_id, [i for i, item in items if item in text])
        for doc_id, text in read_normalised_texts("documents", "doc_id")
    ]
    assert sum(bool(matched_ids) for _, matched_ids in expected) > 10
    assert_rows(
        jobs.contamination_report(spark, sample_data_dir("sf0.01")).select(
            "doc_id", "item_ids"
        ),
        expected,
    )


INSTRUCTION = "read the following question with care and then answer it in one short sentence without giving reasons"


def test_shared_boilerplate_is_not_flagged_or_compared(spark, monkeypatch):
    questions = [prose(i, 4 + i % 20) for i in range(100)]
    items = [(i, f"{INSTRUCTION}: {question}") for i, question in enumerate(questions)]
    items += [
        (
            200 + i,
            f"{INSTRUCTION}: {SPEED_TEMPLATE.format('Tom', 100 + i, 2, 'Ann', 300 + i, 3)}",
        )
        for i in range(100)
    ]
    cases = [(INSTRUCTION, [], False)] * 200 + [
        (items[i][1], [items[i][0]], False) for i in (0, 19, 157)
    ]
    cases += [
        (questions[6], [6], False),
        (SPEED_TEMPLATE.format("Raj", 45, 4, "Mia", 70, 5), [200], True),
    ]
    docs = documents(
        spark,
        [
            (i, f"{prose(500 + i)}. {text} so {prose(900)}")
            for i, (text, *_) in enumerate(cases)
        ],
    )

    compare = decontamination._comparisons
    comparisons = []
    monkeypatch.setattr(
        decontamination,
        "_comparisons",
        lambda *args: comparisons.append(compare(*args)) or comparisons[0],
    )
    flagged_df = flag_contaminated(
        docs, create_table_df(spark, "benchmark", items)
    ).drop("item_share")
    assert_rows(
        flagged_df,
        [
            (i, bool(ids), ids, is_variant)
            for i, (_, ids, is_variant) in enumerate(cases)
        ],
    )
    assert (
        comparisons[0].filter("doc_id < 200").isEmpty() and comparisons[0].count() < 20
    )


def test_flags_copies_with_inserted_word_or_unknown_units(spark):
    words = [f"word{letter}" for letter in "abcdefghijklmnopqr"]
    energy_template = "A current of {} flows for {} at {}. What is the energy?"
    items = [
        (1, " ".join(words)),
        (2, energy_template.format("2 amperes", "3 hours", "12 volts")),
        (3, "too short"),
    ]
    texts = [
        " ".join([*words[:position], "extra", *words[position:]])
        for position in range(1, 18)
    ]
    texts += [
        energy_template.format("5 A", "4 h", "3 kV"),
        energy_template.format("40mA", "nine fortnights", "2 Megavolts"),
    ]
    benchmark = create_table_df(spark, "benchmark", items)
    flagged_df = flag_contaminated(documents(spark, list(enumerate(texts))), benchmark)
    assert_rows(
        flagged_df, [(i, True, [1 + (i > 16)], 1.0, i > 16) for i in range(len(texts))]
    )
    assert_rows(
        describe_items(benchmark).drop("template"),
        [(1, 18, True), (2, 16, True), (3, 2, False)],
    )


def test_template_detection_matches_brute_force(spark):
    rng = random.Random(8)
    names = ["Ada", "Ben", "Cy"]
    templates = [
        " {} ".join(prose(10 * n + part, 2).replace(".", "") for part in range(4))
        for n in range(6)
    ]

    def sample_question():
        return rng.randrange(len(templates)), rng.choices(names, k=3)

    def is_consistent(item_slots, doc_slots):
        return (
            len(set(item_slots))
            == len(set(doc_slots))
            == len(set(zip(item_slots, doc_slots)))
        )

    items = [(n, sample_question()[1]) for n in range(4)]
    questions = [sample_question() for _ in range(150)]
    expected = [
        [
            n
            for n, item_slots in items
            if n == template_id and is_consistent(item_slots, doc_slots)
        ]
        for template_id, doc_slots in questions
    ]
    docs = documents(
        spark,
        [
            (i, templates[template_id].format(*doc_slots))
            for i, (template_id, doc_slots) in enumerate(questions)
        ],
    )
    benchmark = create_table_df(
        spark,
        "benchmark",
        [(n, templates[n].format(*item_slots)) for n, item_slots in items],
    )
    flagged_df = flag_contaminated(docs, benchmark, LeakRule(min_share=1))
    assert 10 < sum(map(len, expected)) < 100
    assert_rows(flagged_df.select("doc_id", "item_ids"), list(enumerate(expected)))
