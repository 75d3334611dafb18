"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pyarrow as pa

from subtally.llm.decontamination import find_contamination
from subtally.llm.templates import WordKind, extract_templates
from tests.llm.support import (
    make_documents,
    replace_words,
    generate_text,
    add_dirty_data,
)
from tests.support import collect_sorted

QUESTION = (
    "{0} walks {4} {5} to the old market while {1} waits at home with the dog. If {2} then returns"
    " by the same road, how far has {3} been left behind in the end?"
)
PASSAGE = generate_text(1, 40)


def test_extract_templates_classifies_words():
    templates = extract_templates(
        pa.array(["The “Zoë” ran 1,200.5 Miles—twice, in 3rd PLACE", "", "…"])
    )
    assert [
        WordKind(kind).name[:3] for kind in templates.kinds
    ] == "LIT NAM LIT NUM UNI NUM LIT NUM LIT".split()
    assert templates.bounds.tolist() == [0, 9, 9, 9]


def test_detects_only_copies_and_consistent_variants(spark):
    original = QUESTION.format("Alice", "Bob", "Alice", "Bob", 12, "miles")
    items = [
        *[
            (1, original),
            (1, original),
            (2, PASSAGE),
            (3, "What is the capital of Atlantis?"),
        ],
        *[(None, generate_text(2, 20)), (4, "the end"), (5, None), (6, "")],
    ]
    words = PASSAGE.split()
    texts = {
        1: f"{generate_text(3, 30)} {original} {generate_text(4, 30)}",
        2: original.upper().replace(" ", " | "),
        3: QUESTION.format("Priya", "Chen", "Priya", "Chen", "seven", "km"),
        4: f"{generate_text(5, 60_000)} {replace_words(PASSAGE, 20)}",
        5: " ".join(words[10:23]),
        6: "so what is the capital of Lemuria, then",
        7: generate_text(2, 20),
        # Not contaminated: too little overlap with an item, reordered words, or null or empty text.
        10: " ".join(words[10:22]),
        11: " ".join(reversed(words)),
        12: None,
        13: "",
        14: "the end",
        # Inconsistent substitution: four distinct names where the question has two.
        15: QUESTION.format("Priya", "Chen", "Omar", "Ines", 7, "km"),
    }
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    matches = find_contamination(
        add_dirty_data(make_documents(spark, texts)),
        benchmark.withColumn("hash", benchmark.text),
    )
    assert collect_sorted(matches) == [
        (1, 1, 34, 34, 0),
        (2, 1, 34, 34, 0),
        (3, 1, 34, 34, 4),
        (4, 2, 39, 40, 0),
        (5, 2, 13, 40, 0),
        (6, 3, 6, 6, 1),
        (7, None, 20, 20, 0),
    ]


def test_detects_variants_of_items_that_are_mostly_template_slots(spark):
    items = [
        (1, "Tom ran 5 miles in 2 hours. How fast did Tom run?"),
        (2, "Add 1, 2, 3, 4, 5, 6, 7, 8, 9 and 10"),
        (3, "What is the mean of 1 2 3 4 5 6 7 8 9 10"),
        (4, "Convert 5 miles to km"),
        (5, "1 2 3 4 5 6"),
    ]
    texts = {
        1: f"{generate_text(3, 30)} Ann ran 7 km in 3 hours. How fast did Ann run? {generate_text(4, 30)}",
        2: "Add 11, 12, 13, 14, 15, 16, 17, 18, 19 and 20",
        3: "What is the mean of 11 12 13 14 15 16 17 18 19 20",
        4: "Convert 9 yards to feet",
        5: "1 2 3 4 5 6",
        # Not contaminated: the slots match, but the literal words do not match any item.
        10: "11 12 13 14 15 16 17 18 19 20 21 22 23 24",
        11: "Ann swam 7 km in 3 hours. How cold did Ann get?",
    }
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert collect_sorted(
        find_contamination(make_documents(spark, texts), benchmark)
    ) == [
        (1, 1, 12, 12, 4),
        (2, 2, 12, 12, 10),
        (3, 3, 15, 15, 10),
        (4, 4, 5, 5, 3),
        (5, 5, 6, 6, 0),
    ]


def test_empty_benchmark_returns_no_matches(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(make_documents(spark, [PASSAGE]), benchmark).isEmpty()
