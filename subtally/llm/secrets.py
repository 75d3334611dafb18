"""Finds credentials in documents through an inverted index of trigrams, with built-ins only.

Each rule's regular expression is turned into a Boolean query over trigrams. Intersecting and uniting
their postings leaves the few documents in which the expression can match, and it runs on those
alone. A rule without mandatory trigrams runs on every document.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    getbit,
    greatest,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from subtally.functions.evaluation import evaluate_once
from subtally.llm.corpus import select_document_texts
from subtally.llm.spread import bit_mask, materialize, prefilter_by_key
from subtally.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression that cannot match the empty string. A match counts if its
    `secret_group`, by default all of it, has at least `min_length` characters."""

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.kind):
            raise ValueError(f"a rule's kind must be one word, not {self.kind!r}")


# Secrets that are recognised by an assignment or by their alphabet.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format of their own.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY-----"),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "url_password", r"://[^\s:/@]+:([^\s/@]+)@", secret_group=1, min_length=6
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """The postings of every three bytes of the lower-cased texts: for a `trigram` and a `block` of
    64 ids, `members` has bit `doc_id` modulo 64 set for each document that holds the trigram.

    Stored in trigram order, it lets `find_secrets` try new rules by reading only their postings.
    """
    return _build_postings(select_document_texts(docs))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """One row per finding: `doc_id`, the rule's `kind`, the `start` and exclusive `end` of the whole
    match in code points from 0, and the `secret` in it.

    Each rule takes its leftmost matches that do not overlap, and then drops those that are too
    short. Findings of different rules may overlap. Without a stored `trigram_index` of `docs`, only
    the postings that the rules ask for are built.

    Null and empty texts have no findings, and long ones are searched whole. Rows without an id are
    left out, a repeated id counts once, other columns are ignored, and no documents give no rows.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each rule its own kind")
    texts = select_document_texts(docs)
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed = {rule: query for rule, query in queries.items() if query != MATCH_ALL}
    searches = []
    if scanned := [rule for rule in rules if rule not in indexed]:
        every_text = texts.withColumn("kinds", lit([rule.kind for rule in scanned]))
        searches.append(_matches(every_text, scanned))
    if indexed:
        index = _build_postings(texts) if index is None else index
        candidates = materialize(find_candidate_documents(index, indexed))
        fetched = prefilter_by_key(texts, candidates, "doc_id").join(
            candidates, "doc_id"
        )
        searches.append(_matches(fetched, list(indexed)))

    so_far = Window.partitionBy("doc_id", "kind").orderBy("number")
    return (
        reduce(DataFrame.unionByName, searches)
        .repartition("doc_id")
        .withColumn("end", F.sum(col("gap") + col("length")).over(so_far))
        .filter(length("secret") >= col("min_length"))
        .select(
            "doc_id",
            "kind",
            (col("end") - col("length")).alias("start"),
            "end",
            "secret",
        )
    )


def find_candidate_documents(
    index: DataFrame, queries: Mapping[SecretRule, TrigramQuery]
) -> DataFrame:
    """Each `doc_id` whose trigrams satisfy some of the queries, with the `kinds` of their rules.

    The queries enter the plan as data, so its generated code stays small however many there are.
    """
    alternatives = [
        {"kind": rule.kind, "trigrams": sorted(trigrams)}
        for rule, query in queries.items()
        for trigrams in query
    ]
    wanted = sorted({trigram for each in alternatives for trigram in each["trigrams"]})
    listed = from_json(
        lit(json.dumps(alternatives)),
        "array<struct<kind: string, trigrams: array<string>>>",
    )
    in_all_postings = aggregate(
        "trigrams",
        lit(-1).cast("long"),
        lambda members, trigram: members.bitwiseAND(
            try_element_at("postings", trigram)
        ),
    )
    set_bits = F.filter(lit(list(range(64))), lambda bit: getbit("members", bit) == 1)
    trigram = col("trigram").cast("string")
    return (
        index.filter(trigram.isin(wanted))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct(trigram, "members"))).alias("postings")
        )
        .select("block", "postings", inline(listed))
        .select("block", "kind", evaluate_once(in_all_postings).alias("members"))
        .filter(col("members") != 0)
        .select("block", "kind", explode(set_bits).alias("bit"))
        .groupBy("block", "bit")
        .agg(collect_set("kind").alias("kinds"))
        .select((shiftleft("block", 6) + col("bit")).alias("doc_id"), "kinds")
    )


def _build_postings(texts: DataFrame) -> DataFrame:
    """Bytes are sliced rather than characters, since finding the nth character takes n steps."""
    return (
        texts.select("doc_id", lower("text").cast("binary").alias("bytes"))
        .withColumn(
            "position", explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
        )
        .groupBy(
            substring("bytes", col("position"), 3).alias("trigram"),
            shiftright("doc_id", 6).alias("block"),
        )
        .agg(bit_or(bit_mask(col("doc_id"))).alias("members"))
    )


def _matches(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Every match of the rules that a text's `kinds` name, with the `gap` since the one before."""

    def search(rule: SecretRule) -> Column:
        pattern = lit(rule.pattern)
        found = arrays_zip(
            transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
            regexp_extract_all("text", pattern, 0).alias("whole"),
            regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
        )
        return when(
            array_contains("kinds", rule.kind) & col("text").rlike(rule.pattern),
            struct(
                lit(rule.kind).alias("kind"),
                lit(rule.min_length).alias("min_length"),
                found.alias("found"),
            ),
        )

    return (
        texts.select("doc_id", inline(array(*map(search, rules))))
        .select(
            "doc_id", "kind", "min_length", posexplode("found").alias("number", "match")
        )
        .filter(col("match.whole").isNotNull())
        .withColumn("length", length("match.whole"))
        .select(
            "doc_id",
            "kind",
            "min_length",
            "number",
            "match.gap",
            "length",
            "match.secret",
        )
    )
