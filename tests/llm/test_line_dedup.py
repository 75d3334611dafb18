import random
import re
from collections import defaultdict
from itertools import permutations, product

import duckdb
import xxhash
from pyspark.sql.functions import (
    col,
    levenshtein,
    lit,
    lower,
    raise_error,
    regexp_extract_all,
)

from subtally.llm import line_dedup, linking
from subtally.llm.line_dedup import (
    EditSimilarity,
    fingerprint_lines,
    find_duplicate_lines,
    remove_lines,
)
from tests.llm.support import (
    make_documents,
    replace_words,
    brute_force_components,
    generate_text,
    add_dirty_data,
)
from tests.support import get_executed_plan, collect_sorted


def normalise_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W\d_]+", line.lower()))


def simhash(normalised_line: str) -> int:
    """Compute a reference SimHash bit by bit, using the same hash function and seed as Spark."""
    hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42)
        for word in set(normalised_line.split())
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_close(*lines: str) -> bool:
    """Return whether the edit distance is at most 10% of the longer line's length.

    DuckDB counts edits in bytes, so the only accented letter is mapped to a single-byte character.
    """
    ascii_lines = [line.replace("é", "E") for line in lines]
    return 10 * duckdb.execute("SELECT levenshtein(?, ?)", ascii_lines).fetchone()[
        0
    ] <= max(map(len, ascii_lines))


def test_fingerprints_match_reference_simhash_without_python_udfs(spark):
    lines = [
        "One",
        "two words",
        "Two, two 22 WORDS again!",
        generate_text(1, 200),
        generate_text(2, 5001),
    ]
    fingerprints = fingerprint_lines(
        make_documents(spark, ["\n".join([*lines, "", "1 + 2"])])
    )
    assert {row.line_no: row.simhash % 2**64 for row in fingerprints.collect()} == {
        n: simhash(normalise_line(line)) for n, line in enumerate(lines)
    }
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(fingerprints))


def test_phrase_level_normalisation_matches_word_level_normalisation(spark):
    # Synthetic input: random mixes of letters, whitespace and symbols.
    rng = random.Random(0)
    alphabet = "aaBéİΣß中𐐀\u0345    \t\r\u00a0.,_7😀"
    lines = ["".join(rng.choices(alphabet, k=n % 30)) for n in range(3000)] + [
        generate_text(1, 50_000)
    ]
    words = regexp_extract_all(lower("text"), lit(r"\p{IsAlphabetic}+"), 0)
    normalised_df = make_documents(spark, lines).select(
        line_dedup._normalise_line(col("text")), words
    )
    assert all(
        normalised == " ".join(words) for normalised, words in normalised_df.collect()
    )


def test_simhash_includes_every_word_of_very_long_line(spark):
    line = generate_text(1, 80_000)
    assert len(set(line.split())) > 2**16
    assert fingerprint_lines(
        make_documents(spark, [line])
    ).first().simhash % 2**64 == simhash(line)


def test_duplicate_lines_match_brute_force(spark):
    notice = generate_text(1, 150)
    words = notice.split()
    texts = [
        *[None, "", "\n\n", "12\n12", f"{notice}\nPage 1 of 9\r\n\n{notice}"],
        *[
            f"{generate_text(10 + n, 12)}\n{replace_words(notice, n)}\nPAGE {n} OF 9."
            for n in range(60)
        ],
        *[
            " ".join(reversed(words)),
            " ".join(words[1:]),
            f"added {notice}",
            " ".join(words[:100]),
        ],
    ]
    normalised_lines = {
        (doc_id, line_no): normalised
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
        if (normalised := normalise_line(line))
    }

    def is_linked(a: tuple, b: tuple) -> bool:
        shorter, longer = sorted((len(normalised_lines[a]), len(normalised_lines[b])))
        return 10 * (longer - shorter) <= longer and is_close(
            normalised_lines[a], normalised_lines[b]
        )

    expected = sorted(
        node
        for node, root in brute_force_components(normalised_lines, is_linked).items()
        if node != root
    )
    assert (
        collect_sorted(
            find_duplicate_lines(add_dirty_data(make_documents(spark, texts)))
        )
        == expected
    )
    assert (
        sum(line_no == 1 for _, line_no in expected) >= 45 and (65, 0) not in expected
    )


def test_detects_duplicates_with_inserted_characters_across_line_lengths(spark):
    pairs = []
    for seed in range(300):
        line = generate_text(seed, 3 + seed // 3)
        step = (len(line), 40, 20)[seed % 3]
        pairs.append(
            (
                line,
                "".join(
                    f"x{line[pos : pos + step]}" for pos in range(0, len(line), step)
                ),
            )
        )
    assert all(is_close(*pair) for pair in pairs)
    duplicates = set(
        collect_sorted(
            find_duplicate_lines(
                make_documents(spark, ["\n".join(pair) for pair in pairs])
            )
        )
    )
    assert duplicates <= {(n, 1) for n in range(300)} and len(duplicates) >= 297


def test_unrelated_lines_with_common_syllables_produce_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    original_links = EditSimilarity.links
    syllables = "th an in er re on at en nd ti es or ing tion ble ly".split()
    lines = [
        " ".join("".join(rng.choices(syllables, k=2)) for _ in range(250))
        for _ in range(200)
    ]

    def links_spy(self, pairs):
        pair_counts.append(pairs.count())
        assert sum(pair_counts) < len(lines)
        return original_links(self, pairs)

    monkeypatch.setattr(EditSimilarity, "links", links_spy)
    docs = make_documents(spark, [*lines, replace_words(lines[0], 5, 100, 200)])
    assert collect_sorted(find_duplicate_lines(docs)) == [(200, 0)]


def test_does_not_materialize_pairs_that_only_share_a_passage(spark, monkeypatch):
    passage = generate_text(0, 60)
    row_counts = []
    original_materialize = linking.materialize
    lines = [f"{generate_text(seed, 14)} {passage}" for seed in range(1, 201)]

    def materialize_spy(df):
        df = original_materialize(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    docs = make_documents(spark, [*lines, replace_words(lines[7], 2, 9)])
    assert collect_sorted(find_duplicate_lines(docs)) == [(200, 0)]
    assert max(row_counts) <= len(lines) * len(line_dedup._lsh_keys())


def test_finds_all_shared_lsh_keys_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_ENTRIES_PER_LIST", 100)
    monkeypatch.setattr(line_dedup, "_ROWS_PER_PASS", 1)
    rng, keys, rows = random.Random(0), line_dedup._lsh_keys(), []
    for doc_id in range(4 * len(keys)):
        signature_a = rng.randbytes(104)
        signature_b = bytearray(rng.randbytes(104))
        length = int(10 * 1.06**doc_id)
        for pos in keys[doc_id // 4][1]:
            signature_b[pos] = signature_a[pos]
        other_length = (
            length,
            length - length // 10,
            length - length // 10,
            length // 2,
        )[doc_id % 4]
        rows += [
            (doc_id, 0, length, signature_a),
            (doc_id, 1, other_length, bytes(signature_b)),
        ]
    buckets = defaultdict(list)
    for *line_id, length, signature in rows:
        for key, positions in keys:
            buckets[key, *(signature[pos] for pos in positions)].append(
                ((*line_id, key), length)
            )
    pairs = (pair for members in buckets.values() for pair in permutations(members, 2))
    expected = {entry for (entry, a), (_, b) in pairs if 10 * abs(a - b) <= max(a, b)}

    lines = spark.createDataFrame(
        [(*row, 4, list(memoryview(signature).cast("q"))) for *row, signature in rows],
        "doc_id long, line_no int, length int, n int, signature array<long>",
    )
    candidates = line_dedup._find_lines_with_shared_keys(lines, 0.9).collect()
    actual = {
        (row.doc_id, row.line_no, key)
        for row in candidates
        for key, _ in keys
        if (row.shared[key // 64] or 0) >> key % 64 & 1
    }
    assert (
        len(expected) == 6 * len(keys)
        and expected <= actual
        and len(actual - expected) <= 4
    )


def test_greedy_edit_bound_counts_characters_and_stops_past_limit(spark):
    words = generate_text(1, 100).split()
    misspelt = [f"{word}x" if pos % 4 == 0 else word for pos, word in enumerate(words)]
    rows = [(words, misspelt), (words, generate_text(2, 100).split())]
    bound = line_dedup._greedy_edits(col("a"), col("b"), lit(60))
    pairs_df = spark.createDataFrame(rows, "a array<string>, b array<string>")
    (similar_edits,), (unrelated_edits,) = collect_sorted(pairs_df.select(bound))
    assert similar_edits == 25 and 60 < unrelated_edits < 70


def test_detects_duplicates_with_shifts_or_one_contiguous_edit(spark):
    pairs = []
    for seed, num_words in enumerate([6, 20, 60, 150, 200, 1300] * 3):
        line = generate_text(seed, num_words)
        max_edits = len(line) // 10
        middle = len(line) // 2
        variants = (
            "x" * max_edits + line,
            "x" * (max_edits // 2) + line[: len(line) - max_edits // 2 + 1],
            line[:middle] + "x" * max_edits + line[middle + max_edits :],
        )
        pairs.append(f"{line}\n{variants[seed // 6]}")
    assert collect_sorted(find_duplicate_lines(make_documents(spark, pairs))) == [
        (n, 1) for n in range(18)
    ]


def test_links_match_exact_edit_distance(spark):
    rng, pairs = random.Random(0), []
    for _ in range(1500):
        words = rng.choices(
            ["a", "ab", "abc", "ba", "cab", "bbbbbb"], k=rng.randint(1, 40)
        )
        edited = list(words)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(edited))
            num_deleted = rng.randint(0, min(2, len(edited) - 1))
            edited[pos : pos + num_deleted] = rng.choices(words, k=rng.randint(0, 2))
        pairs.append((" ".join(words), " ".join(edited)))
    rows = [(n, n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "a int, b int, text_a string, text_b string")
    linked_ids = {
        row.a for row in EditSimilarity(pairs_df, 0.9, 64).links(pairs_df).collect()
    }
    assert (
        linked_ids == {n for n, pair in enumerate(pairs) if is_close(*pair)}
        and 300 < len(linked_ids) < 1200
    )


def get_linked_pair_ids(spark, pairs: list[tuple[str, str]]) -> set[int]:
    rows = [(n, n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "a int, b int, text_a string, text_b string")
    return {
        row.a for row in EditSimilarity(pairs_df, 0.9, 64).links(pairs_df).collect()
    }


def test_short_lines_skip_greedy_edit_bound(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_greedy_edits", lambda *_: raise_error("walked").cast("int")
    )
    line = generate_text(1, 40)
    assert get_linked_pair_ids(
        spark,
        [
            (line, replace_words(line, 3, 30)),
            (line, replace_words(line, *range(3, 30))),
        ],
    ) == {0}


def test_edit_threshold_is_exact_across_line_lengths_and_unicode_scripts(spark):
    pairs = []
    for length in (10, 200, 640, 650, 2000):
        line = f"{generate_text(length, length)[: length - 1]}z"
        for replacement in "xж𐐨":
            for num_edits in (length // 10, length // 10 + 1):
                positions = set(
                    random.Random(num_edits).sample(range(length), num_edits)
                )
                pairs.append(
                    (
                        line,
                        "".join(
                            replacement if pos in positions else char
                            for pos, char in enumerate(line)
                        ),
                    )
                )
    assert get_linked_pair_ids(spark, pairs) == set(range(0, len(pairs), 2))


def test_edit_distance_is_exact_when_common_prefix_and_suffix_overlap(spark):
    texts = [
        "".join(letters) for size in range(5) for letters in product("aж", repeat=size)
    ]
    pairs_df = spark.createDataFrame(
        list(product(texts, texts, range(3))), "a string, b string, most int"
    )
    is_within_limit = line_dedup._within_edit_distance(col("a"), col("b"), col("most"))
    assert pairs_df.where(
        ~is_within_limit.eqNullSafe(levenshtein("a", "b") <= col("most"))
    ).isEmpty()


def test_long_lines_with_inserted_and_deleted_words_match_exact_edit_distance(spark):
    rng, pairs = random.Random(0), []
    for _ in range(300):
        words = rng.choices(["a", "ab", "abc", "ba", "cab", "bbbbbb"], k=220)
        edited = list(words)
        for _ in range(rng.randint(0, 50)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 2)] = rng.choices(
                words, k=rng.randint(0, 2)
            )
        pairs.append((" ".join(words), " ".join(edited)))
    linked_ids = get_linked_pair_ids(spark, pairs)
    assert (
        linked_ids == {n for n, pair in enumerate(pairs) if is_close(*pair)}
        and 60 < len(linked_ids) < 240
    )


def test_prefix_filter_rejects_only_lines_beyond_edit_threshold(spark):
    line = generate_text(1, 100)[:400]
    candidates = [f"{'x' * n}{line[: 400 - n]}" for n in range(21)] + [
        f"{line[n:]}x" for n in range(40)
    ]
    candidates += [f"{'x' * 39}{line[39:-1]}x", generate_text(2, 100)[:400]]
    exceeds_limit = line_dedup._prefix_distance_exceeds(lit(line), col("text"), lit(40))
    assert [
        row.text
        for row in make_documents(spark, candidates).where(exceeds_limit).collect()
    ] == candidates[-1:]


def test_very_long_lines_are_compared_without_truncation(spark):
    words = generate_text(1, 25_000).split()
    shifted = [*words[:300], *words[:3], *words[300:24_000], words[0], *words[24_000:]]
    docs = make_documents(
        spark, [" ".join(words), " ".join(shifted), generate_text(2, 25_000)]
    )
    assert collect_sorted(find_duplicate_lines(docs)) == [(1, 0)]


def test_remove_lines_preserves_remaining_lines(spark):
    docs = add_dirty_data(make_documents(spark, [None, "a\n\nb\r\nc\n", "a", "kept\n"]))
    lines_to_remove = spark.createDataFrame(
        [(1, 3), (1, 0), (2, 0)], "doc_id long, line_no int"
    )
    result = remove_lines(docs, lines_to_remove).select(
        "doc.doc_id", "text", "n_removed", "doc.lines"
    )
    assert collect_sorted(result) == [
        (0, None, 0, "lines"),
        (1, "\nb\r\n", 2, "lines"),
        (2, "", 1, "lines"),
        (3, "kept\n", 0, "lines"),
    ]
