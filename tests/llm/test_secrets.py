"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm.queries import secret_scan
from subtally.llm.secrets import (
    DEFAULT_RULES,
    SecretRule,
    find_candidate_documents,
    find_secrets,
    build_trigram_index,
)
from subtally.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    add_dirty_data,
)
from tests.support import get_executed_plan, collect_sorted

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE7" * 2
TEXTS = {
    -70: f'😀é token = "{HEX}" and {ACCESS}',
    0: None,
    1: "",
    2: "ab",
    3: f"PassWord':  'hunter22 apikey=short API_KEY:abcdef {ACCESS[:-1]} {HEX[:23]}",
    4: "token=token=abcdefgh secret=abc secret=token:abcdefgh toKen=abcdefgh",
    63: "-----BEGIN RSA PRIVATE KEY-----\nhttps://someone:not-real@example.com/",
    64: f"İİİ ghp_{'x' * 36} xoxb-0000000000-made-up",
    2**40: generate_text(1, 40_000) + f" passwd:{ACCESS}" + " secret=abcdef" * 2000,
}


def brute_force_scan(texts: dict, rules=DEFAULT_RULES) -> list[tuple]:
    return sorted(
        (doc_id, rule.kind, *match.span(), match[rule.secret_group])
        for doc_id, text in texts.items()
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.secret_group]) >= rule.min_length
    )


def matches_trigram_query(text: str, query) -> bool:
    return any(
        all(trigram in text.lower() for trigram in trigrams) for trigrams in query
    )


@pytest.mark.parametrize(
    ("pattern", "alternatives"),
    [
        ("Abcd[0-9]+", [["abc", "bcd"]]),
        ("ab[cD]e?", [["abc"], ["abd"]]),
        ("(abc|xyz).*end", [["abc", "end"], ["end", "xyz"]]),
        ("(ab){2,}", [["aba", "bab"]]),
        *[
            (regex, [[]])
            for regex in ["[0-9a-f]{24,}", "abc|x", "(abc)*", "a[^b]c", r"\p{L}abc"]
        ],
        ("a[b[c]]d", [[]]),
    ],
)
def test_extracts_required_trigrams(pattern, alternatives):
    assert sorted(map(sorted, build_trigram_query(pattern))) == alternatives


PATTERNS = st.recursive(
    st.sampled_from(["a", "bc", "Dab", "[ab]", "[^a]", ".", "é", r"\d"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{2,5}"])
    ),
    max_leaves=6,
)


@settings(deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_trigram_query(
        data.draw(st.from_regex(pattern)), build_trigram_query(pattern)
    )


def test_findings_match_full_scan_without_python_udfs(spark):
    findings_df = find_secrets(add_dirty_data(make_documents(spark, TEXTS)))
    assert collect_sorted(findings_df) == brute_force_scan(TEXTS)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(findings_df))


def test_stored_index_prunes_candidates_for_new_rules(spark, tmp_path):
    texts = {doc_id: text for doc_id, text in TEXTS.items() if doc_id < 100}
    docs_df = make_documents(spark, texts)
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("hunter", r"hunter\d+|akia")
    queries = {rule: build_trigram_query(rule.pattern)}
    assert queries[rule] != MATCH_ALL
    assert set(collect_by_id(find_candidate_documents(index_df, queries))) == {-70, 3}
    assert collect_sorted(find_secrets(docs_df, [rule], index_df)) == brute_force_scan(
        texts, [rule]
    )


def test_report_lists_sorted_spans_for_every_document(spark, tmp_path):
    add_dirty_data(make_documents(spark, TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_by_id(secret_scan(spark, str(tmp_path)))
    spans = "assign:3:44,hex:12:44,access:50:70"
    empty_digest = hashlib.sha256(b"").hexdigest()
    assert set(report) == set(TEXTS)
    assert report[-70][1:] == (
        1,
        1,
        1,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )
    assert report[0][1:] == (0, 0, 0, empty_digest, "")
    assert report[63][4:] == (empty_digest, "private_key:0:31,url_password:37:57")


def test_rejects_duplicate_rule_kinds(spark):
    with pytest.raises(ValueError, match="own kind"):
        find_secrets(make_documents(spark, []), [DEFAULT_RULES[0]] * 2)
