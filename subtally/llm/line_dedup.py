"""Deduplicate near-identical lines, keeping one per cluster, using only built-in functions.

Each line is normalised to its lowercase words and gets a 64-bit SimHash of the distinct words.
Fingerprints within a Hamming distance of two agree on two of their four 16-bit blocks, so lines are
joined on each pair of blocks (Manku et al., "Detecting near-duplicates for web crawling", 2007).
A few edits often change more bits than that, so lines are also joined on 72 LSH bands of
MinHashes of their character n-grams. Each quarter of a line has its own MinHashes: edits shift an
n-gram only slightly, whereas unrelated lines share n-grams at arbitrary positions. Candidate pairs
are verified by edit distance and clustered into connected components.
"""

import math
import random
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    encode,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    java_method,
    least,
    levenshtein,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from subtally.functions.evaluation import evaluate_once, bind_values
from subtally.llm.corpus import select_document_texts, deduplicate_by_id
from subtally.llm.linking import ColumnSimilarity, Similarity, cluster_near_duplicates
from subtally.llm.spread import (
    bit_mask,
    join_skewed,
    join_with_prefilter,
    materialize,
    materialize_result,
    prefilter_by_key,
)
from subtally.session import task_count, with_setting

# SimHash vote counters are packed into longs, in lanes whose top bit must stay clear. Votes are first
# summed seven words at a time in 4-bit lanes, leaving far fewer rows to aggregate, then in 32-bit lanes.
_WORDS_PER_ROW = 7
_NIBBLE_ONES = 0x1111_1111_1111_1111
_LANE_BITS = 32
_LANE_ONES = 0x0000_0001_0000_0001
_MAJORITY_BIT = 30

# A line's signature is packed eight bytes per long: one byte per MinHash, then the SimHash bytes.
_QUARTERS = 4
_MINHASHES_PER_QUARTER = 24
_MINHASHES = _QUARTERS * _MINHASHES_PER_QUARTER
_GRAMS_PER_ROW = 8
_LINES_PER_TASK = 50_000

# A line has one join key per band and per pair of blocks. All keys are joined, a few per pass.
_MIN_KEYS_PER_PASS = 3
_ROWS_PER_PASS = 5_000_000

# Most keys are unique to one line. To find the shared ones, each is packed into an entry of one long.
# From high bits to low: a hash of its bucket, the log of the line's length, and a line hash as its tag.
_TAG_BITS = 31
_LENGTH_BITS = 10
_LENGTH_BUCKET_STEPS = 47
_ENTRIES_PER_LIST = 100_000
_MIN_ENTRIES_PER_PASS = 20
_AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)

# A sketch holds four bits of each MinHash.
_SKETCH_COLUMNS = [f"sketch_{number}" for number in range(_MINHASHES // 16)]
_LOW_NIBBLE_MASK = 0x0F0F_0F0F_0F0F_0F0F
_HINT_COLUMNS = ["n", "length", "simhash", *_SKETCH_COLUMNS]

_LOOK_AHEAD_WORDS = 32
_SHORT_WORD_LETTERS = 64
_PREFIX_CHECK_LETTERS = 8
_PREFIX_CHECK_EDITS = 1024
_DIRECT_EDITS = 64
_PHRASE_PATTERN = r"\p{IsAlphabetic}[\p{IsAlphabetic} ]*(?<! )"
_STRING_UTILS = "org.apache.commons.lang3.StringUtils"


class _LengthTier(NamedTuple):
    """LSH parameters for lines of at least `min_length` characters.

    Longer lines need longer n-grams to distinguish them. Fewer of those survive edits, so a band uses
    fewer MinHashes and the sketches need fewer `equal_nibbles`: with 10% of the characters replaced
    at random, about 58, 50, 44, 38 or 34 nibbles are equal, depending on the tier.
    """

    min_length: int
    n: int
    band_size: int
    equal_nibbles: int


_LENGTH_TIERS = (
    _LengthTier(0, 3, 4, 40),
    _LengthTier(49, 4, 4, 33),
    _LengthTier(193, 5, 4, 26),
    _LengthTier(1025, 6, 3, 21),
    _LengthTier(8193, 7, 2, 20),
)


def find_duplicate_lines(
    docs: DataFrame, min_similarity: float = 0.9, max_distance: int = 12
) -> DataFrame:
    """Return the `doc_id` and zero-based `line_no` of every line except the first in its cluster.

    Lines are split on line feeds and ordered by id, then line number. Words are runs of letters, so
    lines that differ only in case, digits, punctuation or spacing are equal. Other lines are linked
    if the edit distance of their normalised forms is at most 1 - `min_similarity` of the longer one.

    Edit distance is computed for lines that share a band or two blocks, if their n-grams are similar or
    their fingerprints differ in at most `max_distance` bits. The search is tuned for a similarity of 0.9
    or more. It can miss pairs, mostly long lines with single-letter edits spread throughout.

    Lines without letters, including null and empty texts, are never reported. Rows without an id are
    dropped, duplicate ids count once, other columns are ignored, and empty input gives an empty result.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _find_later_occurrences(
            select_document_texts(docs), min_similarity, max_distance
        ),
    )


def _find_later_occurrences(
    texts: DataFrame, min_similarity: float, max_distance: int
) -> DataFrame:
    occurrences = materialize(fingerprint_lines(texts))
    node = struct("doc_id", "line_no")
    distinct_forms = materialize(
        occurrences.groupBy("digest", "check", "length", "simhash").agg(
            F.min(node).alias("first"), F.count("*").alias("count")
        )
    )
    form_key = struct("digest", "check").alias("form")
    duplicate_forms = distinct_forms.filter(col("count") > 1).select(
        form_key, "count", "first"
    )
    exact_matches = prefilter_by_key(
        occurrences.select(form_key, node.alias("node")), duplicate_forms, "form"
    )
    exact_matches = join_skewed(exact_matches, duplicate_forms, "form", "count")

    similarity = EditSimilarity(texts, min_similarity, max_distance)
    signatures = _compute_line_minhashes(
        texts, distinct_forms.select("first.*", "length", "simhash"), min_similarity
    )
    colliding = materialize_result(
        texts.sparkSession,
        lambda: _find_lines_with_shared_keys(signatures, min_similarity),
    )
    near_matches = cluster_near_duplicates(
        _find_candidates(colliding, similarity), similarity
    )
    duplicates = (
        exact_matches.select(*near_matches.columns)
        .union(near_matches)
        .filter(col("node") != col("first"))
    )
    return duplicates.select("node.doc_id", "node.line_no")


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given lines and return, per document, the original row as the struct `doc`, the new
    `text` and `n_removed`. A text with no lines removed is unchanged, even if null; a text with all
    lines removed is empty."""
    removals = materialize(
        lines.groupBy("doc_id").agg(collect_list("line_no").alias("gone"))
    )
    retained_line_nos = array_except(sequence(lit(0), F.size("lines") - 1), "gone")
    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    docs = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), struct("*").alias("doc")
    )
    return (
        join_with_prefilter(docs, removals, "doc_id", "left")
        .withColumn("lines", when(col("gone").isNotNull(), split("doc.text", "\n")))
        .select(
            "doc",
            coalesce(cleaned_text, "doc.text").alias("text"),
            coalesce(array_size("gone"), lit(0)).cast("long").alias("n_removed"),
        )
    )


def fingerprint_lines(texts: DataFrame) -> DataFrame:
    """Return `doc_id` and `line_no` for each line with letters, along with the `length` and `simhash` of
    its normalised form and two hashes, `digest` and `check`, that together identify that form.
    """
    words = [get("words", col("at") + i) for i in range(_WORDS_PER_ROW)]
    hashes = {
        f"hash_{i}": when(word.isNull(), 0).otherwise(xxhash64(word))
        for i, word in enumerate(words)
    }
    nibbles = {
        f"nibbles_{bit}": reduce(
            add, (shiftright(name, bit).bitwiseAND(_NIBBLE_ONES) for name in hashes)
        )
        for bit in range(4)
    }
    counters = [
        F.sum(shiftright(f"nibbles_{bit}", start).bitwiseAND(15 * _LANE_ONES)).alias(
            f"votes_{start + bit}"
        )
        for start in range(0, _LANE_BITS, 4)
        for bit in range(4)
    ]
    starts = sequence(lit(0), F.size("words") - 1, lit(_WORDS_PER_ROW))
    keys = ["doc_id", "line_no", "digest", "check", "length"]
    return (
        _explode_lines(texts)
        .withColumn("form", evaluate_once(_normalise_line(col("line"))))
        .filter(col("form") != "")
        .withColumn("words", array_distinct(split("form", " ")))
        .withColumns(
            {
                "digest": xxhash64("form"),
                "check": xxhash64(lit(1), "form"),
                "length": F.length("form"),
            }
        )
        # An inner explode would make the optimizer split each line again to test for emptiness.
        .select(*keys, "words", explode_outer(starts).alias("at"))
        .withColumns({"n_words": F.size("words"), **hashes})
        .withColumns(nibbles)
        .groupBy(*keys)
        .agg(F.max("n_words").alias("n_features"), *counters)
        .select(*keys, _majority_bias().alias("simhash"))
    )


def _majority_bias() -> Column:
    """Build the SimHash from the vote counters. Each lane is biased so that it carries into the
    majority bit if more than half the features voted for it."""
    bias = ((1 << _MAJORITY_BIT) - 1 - shiftright("n_features", 1)) * _LANE_ONES

    def extract_majority_bits(shift: int) -> Column:
        majority = shiftright(col(f"votes_{shift}") + bias, _MAJORITY_BIT)
        return shiftleft(majority.bitwiseAND(_LANE_ONES), shift)

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(extract_majority_bits, range(_LANE_BITS)),
    )


def _compute_line_minhashes(
    texts: DataFrame, target_lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return `target_lines`, keyed by `doc_id` and `line_no`, with `length`, `n` and their `signature`.

    A line gets a row for its own n-gram size, and for that of any longer line it may be similar to.
    """
    length = col("length")
    n = col("n")
    quarter = col("quarter")
    max_match_length = ceil(try_divide(length, lit(min_similarity)))
    tier_indices = sequence(_tier_index(length), _tier_index(max_match_length))
    padding = repeat(lit(" "), n - 1)
    gram_count = length.cast("long") + n - 1
    first = (gram_count * quarter / _QUARTERS).cast("int")
    last = greatest((gram_count * (quarter + 1) / _QUARTERS).cast("int") - 1, first)
    gram_hashes = {
        f"gram_{k}": expr(
            f"xxhash64(substring(bytes, 2 * least(at + {k}, last) + 1, 2 * n))"
        )
        for k in range(_GRAMS_PER_ROW)
    }

    def build_minhash_sql(k: int) -> str:
        """Return the SQL for MinHash `k`, which ranks the n-gram hashes with its own shift and XOR mask."""
        mask = random.Random(k).getrandbits(64) - (1 << 63)
        ranks = ", ".join(f"shiftleft({gram}, {k}) ^ {mask}L" for gram in gram_hashes)
        return f"xxhash64(min(least({ranks})))"

    packed_hashes = {
        f"long_{offset}": _pack_low_bytes(
            [build_minhash_sql(k) for k in range(offset, offset + 8)]
        )
        for offset in range(0, _MINHASHES_PER_QUARTER, 8)
    }
    signature_cols = [
        F.max(when(quarter == q, col(name)))
        for q in range(_QUARTERS)
        for name in packed_hashes
    ]
    num_partitions = max(
        task_count(texts.sparkSession), target_lines.count() // _LINES_PER_TASK
    )
    return (
        _explode_lines(texts)
        # Repartition the lines up front to avoid shuffling their larger partial aggregates.
        .repartition(num_partitions, "doc_id", "line_no")
        .join(target_lines.hint("shuffle_hash"), ["doc_id", "line_no"])
        .withColumn("form", evaluate_once(_normalise_line(col("line"))))
        .withColumn("scale", explode_outer(tier_indices))
        .withColumn("n", get(lit([tier.n for tier in _LENGTH_TIERS]), "scale"))
        # `substring` scans a string from its start, but indexes binary data in constant time.
        .withColumn("bytes", encode(concat(padding, "form", padding), "UTF-16BE"))
        .withColumn("quarter", explode(lit(list(range(_QUARTERS)))))
        .withColumn("last", last)
        .withColumn("at", explode_outer(sequence(first, "last", lit(_GRAMS_PER_ROW))))
        .withColumns(gram_hashes)
        .groupBy(*target_lines.columns, "n", "quarter")
        .agg(*(value.alias(name) for name, value in packed_hashes.items()))
        .groupBy(*target_lines.columns, "n")
        .agg(array(*signature_cols, "simhash").alias("signature"))
        .drop("simhash")
    )


def _tier_index(length: Column) -> Column:
    return reduce(
        add,
        (when(length < tier.min_length, 0).otherwise(1) for tier in _LENGTH_TIERS[1:]),
    )


def _tier_setting(name: str, n: Column) -> Column:
    """Look up the field `name` of the length tier with n-gram size `n`."""
    by_size = {tier.n: getattr(tier, name) for tier in _LENGTH_TIERS}
    return get(lit([by_size.get(size, 0) for size in range(max(by_size) + 1)]), n)


def _pack_low_bytes(values: list[str]) -> Column:
    """Pack the lowest byte of each of up to eight SQL expressions into one long."""
    return expr(
        " | ".join(
            f"shiftleft({value} & 255, {8 * i})" for i, value in enumerate(values)
        )
    )


def _add_hint_columns(lines: DataFrame) -> DataFrame:
    """Add the hint columns that are derived from `signature`."""

    def get_low_nibbles(index: int) -> Column:
        return get("signature", index).bitwiseAND(_LOW_NIBBLE_MASK)

    sketch = {
        name: get_low_nibbles(2 * i).bitwiseOR(shiftleft(get_low_nibbles(2 * i + 1), 4))
        for i, name in enumerate(_SKETCH_COLUMNS)
    }
    return lines.withColumns({"simhash": get("signature", _MINHASHES // 8), **sketch})


def _count_equal_nibbles(hint_a: Column, hint_b: Column) -> Column:
    def count_mismatches(name: str) -> Column:
        bits = hint_a[name].bitwiseXOR(hint_b[name])
        bits = bits.bitwiseOR(shiftright(bits, 2))
        return bit_count(bits.bitwiseOR(shiftright(bits, 1)).bitwiseAND(_NIBBLE_ONES))

    return _MINHASHES - reduce(add, map(count_mismatches, _SKETCH_COLUMNS))


def _band_byte_indices() -> list[list[int]]:
    """Return the signature byte indices of each band. A band covers two quarters, so edits confined to
    the other two do not affect it. Any two bands share at most one MinHash."""
    half = _MINHASHES_PER_QUARTER // 2
    return [
        [
            quarter * _MINHASHES_PER_QUARTER
            + upper * half
            + (column + upper * slope) % half
            for upper in (0, 1)
            for quarter, column in zip(pair, (start, start + half // 2))
        ]
        for slope, pair in enumerate(combinations(range(_QUARTERS), 2))
        for start in range(half)
    ]


def _block_byte_indices() -> list[list[int]]:
    """Return the signature byte indices of each pair of SimHash blocks."""
    return [
        [a, a + 1, b, b + 1]
        for a, b in combinations(range(_MINHASHES, _MINHASHES + 8, 2), 2)
    ]


def _lsh_keys() -> list[tuple[int, list[int]]]:
    return list(enumerate(_band_byte_indices() + _block_byte_indices()))


def _find_lines_with_shared_keys(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the lines that share a key with another line of compatible length. `shared` is a bitmap of
    those keys, and `n_shared` counts them. Hash collisions can cause false positives but no false negatives.
    """
    lines = materialize(lines).withColumn(
        "tag", shiftrightunsigned(F.hash("doc_id", "line_no", "n"), 1)
    )
    count = lines.count()
    keys = _lsh_keys()
    key = col("key")
    keys_per_pass = max(_ROWS_PER_PASS // max(count, 1), _MIN_ENTRIES_PER_PASS)
    # Entries per task are bounded, so collecting the lists need not fall back to sort-based aggregation.
    with with_setting(
        lines.sparkSession, _AGG_FALLBACK_THRESHOLD_CONF, str(_LINES_PER_TASK)
    ):
        pass_results = [
            materialize(
                _find_colliding_entries(
                    lines, count, keys[start : start + keys_per_pass], min_similarity
                )
            )
            for start in range(0, len(keys), keys_per_pass)
        ]
    bitmap_words = [
        bit_or(when(key.between(i, i + 63), bit_mask(key)))
        for i in range(0, len(keys), 64)
    ]
    shared_keys = (
        reduce(DataFrame.union, pass_results)
        .groupBy("tag")
        .agg(array(*bitmap_words).alias("shared"), F.count("*").alias("n_shared"))
    )
    return lines.join(shared_keys.hint("merge"), "tag").drop("tag")


def _find_colliding_entries(
    lines: DataFrame,
    count: int,
    keys: list[tuple[int, list[int]]],
    min_similarity: float,
) -> DataFrame:
    """Return the `tag` and `key` of entries whose neighbour in sort order has the same bucket and a
    compatible length. Entries are shuffled and sorted as arrays, which is far cheaper than one row each.
    """
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism, count // _LINES_PER_TASK
    )
    max_gap = math.ceil(
        -_LENGTH_BUCKET_STEPS * math.log(max(min_similarity - 1e-6, 2**-31))
    )
    log_length = shiftleft(floor(log("length") * _LENGTH_BUCKET_STEPS), _TAG_BITS)
    entry = (
        col("bucket")
        .bitwiseAND(-1 << _TAG_BITS + _LENGTH_BITS)
        .bitwiseOR(col("ending"))
    )
    shard = pmod("bucket", lit(count // _ENTRIES_PER_LIST + 1)).alias("part")
    partitioned = (
        lines.select("signature", "n", log_length.bitwiseOR(col("tag")).alias("ending"))
        .withColumn("task", pmod(F.hash("ending"), lit(num_partitions)))
        .repartitionById(num_partitions, "task")
    )
    sorted_entries = (
        _assign_buckets(partitioned, keys)
        .groupBy("task", "key", shard)
        .agg(collect_list(entry).alias("entries"))
        .repartition(num_partitions, "key", "part")
        .groupBy("key", "part")
        .agg(sort_array(flatten(collect_list("entries"))).alias("entries"))
    )
    previous, current, following = (
        shiftright(get("entries", col("at") + i), _TAG_BITS) for i in (-1, 0, 1)
    )
    return (
        sorted_entries.select(
            "key", "entries", posexplode("entries").alias("at", "entry")
        )
        .filter((current - previous <= max_gap) | (following - current <= max_gap))
        .select(
            col("entry").bitwiseAND((1 << _TAG_BITS) - 1).cast("int").alias("tag"),
            "key",
        )
    )


def _find_candidates(lines: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `bucket`, `node` and `hint` of the lines that may match another on a `shared` key.

    Each pass frees its shuffle files before the next. Near-duplicate lines collide in many buckets, so
    buckets with identical members are deduplicated.
    """
    count, n_shared = lines.agg(F.count("*"), F.sum("n_shared")).first()
    lines = _add_hint_columns(lines)
    keys = _lsh_keys()
    keys_per_pass = (
        max(_ROWS_PER_PASS, _MIN_KEYS_PER_PASS * count) * len(keys) // (n_shared or 1)
    )
    is_shared = (
        get("shared", shiftright("key", 6)).bitwiseAND(bit_mask(col("key"))) != 0
    )
    node = struct("doc_id", "line_no").alias("node")
    join_condition = expr(
        "a.bucket = b.bucket AND (a.doc_id != b.doc_id OR a.line_no != b.line_no)"
    )
    join_condition &= similarity.may_link(
        *(struct(*(f"{side}.{name}" for name in _HINT_COLUMNS)) for side in "ab")
    )
    pass_results = []
    for start in range(0, len(keys), keys_per_pass):
        members = _assign_buckets(lines, keys[start : start + keys_per_pass]).filter(
            is_shared
        )
        candidates = members.alias("a").join(
            members.alias("b").hint("merge"), join_condition, "left_semi"
        )
        pass_results.append(materialize(candidates.select("bucket", node, "n")))
    candidates = reduce(DataFrame.union, pass_results)
    buckets = materialize(
        candidates.groupBy("bucket")
        .agg(
            F.count("*").alias("count"), bit_xor(xxhash64("node", "n")).alias("members")
        )
        .groupBy("count", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    candidates = materialize(
        join_skewed(
            prefilter_by_key(candidates, buckets, "bucket"), buckets, "bucket", "count"
        )
    )
    hints = prefilter_by_key(
        lines.select(node, "n", struct(*_HINT_COLUMNS).alias("hint")),
        candidates,
        "node",
    )
    return materialize(
        candidates.join(hints.hint("merge"), ["node", "n"]).select(
            "bucket", "node", "hint"
        )
    )


def _assign_buckets(lines: DataFrame, keys: list[tuple[int, list[int]]]) -> DataFrame:
    """Assign each line a `bucket` for each `key`, given as its id and its signature byte indices."""
    cols = [f"cell_{i}" for i in range(4)]
    key_structs = expr(
        f"array({', '.join(f'struct{(key_id, *byte_indices)}' for key_id, byte_indices in keys)})"
    )
    value = _pack_low_bytes(
        [
            f"shiftright(get(signature, shiftright({c}, 3)), shiftleft({c} & 7, 3))"
            for c in cols
        ]
    )
    size = when(
        col("cell_0") < _MINHASHES, _tier_setting("band_size", col("n"))
    ).otherwise(len(cols))
    bucket = xxhash64("key", "n", call_function("shiftleft", value, 64 - 8 * size))
    return lines.select("*", inline(key_structs).alias("key", *cols)).withColumn(
        "bucket", bucket
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _normalise_line(line: Column) -> Column:
    """Return the line's lowercase words joined by single spaces. The regex costs far more per match than
    per character, so words already separated by single spaces are captured in one match.
    """
    line = when(line.contains("  "), regexp_replace(line, "  +", " ")).otherwise(line)
    return concat_ws(" ", regexp_extract_all(lower(line), lit(_PHRASE_PATTERN), 0))


def _join_words(words: Column) -> Column:
    return concat_ws(" ", words, lit(""))


def _greedy_edits(a: Column, b: Column, max_edits: Column) -> Column:
    """Compute an upper bound on the edit distance between two word arrays in linear time. At each
    mismatch, substitute a word or skip the fewest words that realign the arrays. Counting
    stops once it exceeds `max_edits`."""

    def make_state(i: Column, j: Column, edits: Column) -> Column:
        return struct(i.alias("i"), j.alias("j"), edits.alias("edits"))

    def look_ahead(words: Column, index: Column, word: Column) -> Column:
        return array_position(F.slice(words, index + 2, _LOOK_AHEAD_WORDS), word).cast(
            "int"
        )

    def advance(acc: Column, _: Column) -> Column:
        i, j, edits = acc["i"], acc["j"], acc["edits"]
        x, y = get(a, i), get(b, j)
        max_length = greatest(F.length(x), F.length(y))
        cost = coalesce(
            when(max_length <= _SHORT_WORD_LETTERS, levenshtein(x, y)), max_length + 1
        )
        substitution_state = make_state(i + 1, j + 1, edits + cost)

        def realign(offsets: Column) -> Column:
            skip_a, skip_b = (when(offsets[side] > 0, offsets[side]) for side in "ab")
            skip = least(skip_a, skip_b)
            return (
                when(
                    skip == skip_a,
                    make_state(
                        i + skip,
                        j,
                        edits + F.length(_join_words(F.slice(a, i + 1, skip))),
                    ),
                )
                .when(
                    skip == skip_b,
                    make_state(
                        i,
                        j + skip,
                        edits + F.length(_join_words(F.slice(b, j + 1, skip))),
                    ),
                )
                .otherwise(substitution_state)
            )

        # Passed as a lambda argument, each search is evaluated once however often its result is used.
        searches = array(
            struct(look_ahead(a, i, y).alias("a"), look_ahead(b, j, x).alias("b"))
        )
        return (
            when((edits > max_edits) | (i >= F.size(a)) & (j >= F.size(b)), acc)
            .when(x == y, make_state(i + 1, j + 1, edits))
            .when(get(a, i + 1) == get(b, j + 1), substitution_state)
            .otherwise(transform(searches, realign)[0])
        )

    steps = sequence(lit(0), F.size(a) + F.size(b))
    return aggregate(steps, make_state(lit(0), lit(0), lit(0)), advance)["edits"]


def _within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the edit distance between two texts is at most `max_edits`.

    Spark's `levenshtein` decodes one text from its start for every character of the other. The Commons
    Lang version, bundled with Spark, visits only the band within the limit, and is called with the
    common prefix and suffix stripped. It counts UTF-16 code units, so texts with surrogate pairs fall
    back to Spark's version.
    """

    def call_string_utils(method: str, *args: Column) -> Column:
        return java_method(lit(_STRING_UTILS), lit(method), *args)

    def strip_common_prefix(x: Column, y: Column) -> tuple[Column, Column]:
        return call_string_utils("difference", y, x), call_string_utils(
            "difference", x, y
        )

    def compute_distance(x: Column, y: Column) -> Column:
        return call_string_utils(
            "getLevenshteinDistance", *strip_common_prefix(x, y), max_edits
        ).cast("int")

    combined = concat(a, b)
    has_no_surrogates = octet_length(encode(combined, "UTF-16BE")) == 2 * F.length(
        combined
    )
    banded_distance = bind_values(
        compute_distance, *map(reverse, strip_common_prefix(a, b))
    )
    return (
        when(has_no_surrogates, banded_distance).otherwise(
            call_function("levenshtein", a, b, max_edits)
        )
        >= 0
    )


def _prefix_distance_exceeds(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the prefixes of two texts already prove that their edit distance exceeds `max_edits`.
    Trimming the same number of characters from the end of both never increases their distance.

    Very long texts, and those sharing a prefix or suffix, are left to the upper bound, which is faster for them.
    """
    affix_len = lit(_PREFIX_CHECK_LETTERS)
    trim_len = greatest(F.length(a), F.length(b)) - 2 * (max_edits + 1)
    shares_affix = (F.left(a, affix_len) == F.left(b, affix_len)) | (
        F.right(a, affix_len) == F.right(b, affix_len)
    )
    prefixes = (F.left(text, F.length(text) - trim_len) for text in (a, b))
    return (
        ~shares_affix
        & (max_edits <= _PREFIX_CHECK_EDITS)
        & ~_within_edit_distance(*prefixes, max_edits)
    )


def _within_word_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether two word arrays are at most `max_edits` edits apart. Common leading and trailing
    words are stripped, and the exact distance is computed only if a cheap upper bound is too high.
    """

    def common_prefix_length(x: Column, y: Column) -> Column:
        is_equal = zip_with(x, y, lambda left, right: left.eqNullSafe(right))
        return array_position(array_append(is_equal, False), False).cast("int") - 1

    def is_within_limit(x: Column, y: Column) -> Column:
        exact_check = _within_edit_distance(_join_words(x), _join_words(y), max_edits)
        return when(_greedy_edits(x, y, max_edits) <= max_edits, True).otherwise(
            exact_check
        )

    def compare_trimmed(n_prefix: Column, n_suffix: Column) -> Column:
        n_common = least(n_prefix + n_suffix, F.size(a), F.size(b))
        return bind_values(
            is_within_limit,
            *(
                F.slice(words, n_prefix + 1, F.size(words) - n_common)
                for words in (a, b)
            ),
        )

    return bind_values(
        compare_trimmed,
        common_prefix_length(a, b),
        common_prefix_length(reverse(a), reverse(b)),
    )


@dataclass(frozen=True)
class EditSimilarity(ColumnSimilarity):
    """Similarity between lines of `texts`, based on the edit distance of their normalised forms."""

    texts: DataFrame
    min_similarity: float
    max_distance: int

    def may_link(self, hint_a: Column, hint_b: Column) -> Column:
        hamming_distance = bit_count(hint_a["simhash"].bitwiseXOR(hint_b["simhash"]))
        lengths = hint_a["length"], hint_b["length"]
        min_nibbles = _tier_setting("equal_nibbles", greatest(hint_a["n"], hint_b["n"]))
        is_similar = (hamming_distance <= self.max_distance) | (
            _count_equal_nibbles(hint_a, hint_b) >= min_nibbles
        )
        return (
            greatest(F.abs(lengths[0] - lengths[1]), lit(1)) <= self._edits(*lengths)
        ) & is_similar

    def texts_of(self, nodes: DataFrame) -> DataFrame:
        line_ids = nodes.select("node.*")
        line_nos_by_doc = line_ids.groupBy("doc_id").agg(
            collect_set("line_no").alias("wanted")
        )
        return (
            join_with_prefilter(self.texts, line_nos_by_doc, "doc_id")
            .select("doc_id", "wanted", split("text", "\n").alias("lines"))
            .withColumn("line_no", explode("wanted"))
            .select(
                struct("doc_id", "line_no").alias("node"),
                _normalise_line(get("lines", "line_no")).alias("text"),
            )
        )

    def is_linked(self, text_a: Column, text_b: Column) -> Column:
        """Check whether two lines are within the allowed edit distance. That takes quadratic time, so long
        lines are first compared word by word. Short lines are faster to compare directly than to tokenise.
        """

        def is_within_limit(max_edits: Column) -> Column:
            words = split(text_a, " "), split(text_b, " ")
            return (
                when(_prefix_distance_exceeds(text_a, text_b, max_edits), False)
                .when(
                    max_edits <= _DIRECT_EDITS,
                    _within_edit_distance(text_a, text_b, max_edits),
                )
                .otherwise(
                    bind_values(
                        lambda a, b: _within_word_edit_distance(a, b, max_edits), *words
                    )
                )
            )

        return bind_values(
            is_within_limit, self._edits(F.length(text_a), F.length(text_b))
        )

    def _edits(self, length_a: Column, length_b: Column) -> Column:
        """Return the maximum edit distance at which lines of these lengths meet `min_similarity`."""
        edits_per_million = round((1 - self.min_similarity) * 1_000_000)
        return (
            greatest(length_a, length_b).cast("long") * edits_per_million / 1_000_000
        ).cast("int")
