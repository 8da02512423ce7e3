"""Tests that rules match reference regexes and learned formats detect standalone credentials without false positives.

All credentials in this module are fake.
"""

import hashlib
import itertools
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries, secret_scan
from eventlens.llm.automata import learn_automaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    generate_text,
    stored_rows,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "toKen",
    "AKIA",
    "0123456789",
    "abcdef",
    "Z9",
    "😀",
    *"=: \"'.\n",
]


def by_rules(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_secret(
    seed, prefix="acme-", alphabet=string.ascii_uppercase + string.digits, length=20
):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    key_assignments = [f"api_key = '{make_fake_secret(seed)}'" for seed in range(60)]
    passphrase_assignments = [
        f"password: {generate_text(seed, 4).replace(' ', '')}" for seed in range(60)
    ]
    benign_texts = [generate_text(seed, 4).replace(" ", "") for seed in range(100, 400)]
    return secret_scan.build_corpus_scanner(
        make_documents_df(
            spark,
            list(
                enumerate(
                    key_assignments
                    + passphrase_assignments
                    + benign_texts
                    + EDGE_CASE_TEXTS
                )
            ),
        )
    )


def test_state_merging_recovers_loop():
    rng = random.Random(0)
    automaton = learn_automaton(
        ["x" + "1-" * int(rng.expovariate(0.5)) + "Z" for _ in range(2000)]
    )
    assert len(automaton.steps) == 4
    assert automaton.log_likelihood("x1Z") == -math.inf
    assert sum(
        2 ** automaton.log_likelihood("x" + "1-" * n + "Z") for n in range(80)
    ) == pytest.approx(1, abs=0.01)


def test_merges_equivalent_states_and_preserves_fixed_length():
    automaton = learn_automaton(
        [
            make_fake_secret(seed, "xy"[seed % 2], string.digits, 3)
            for seed in range(1000)
        ]
    )
    valid_strings = map("".join, itertools.product("xy", *[string.digits] * 3))
    assert len(automaton.steps) == 5
    assert sum(
        2 ** automaton.log_likelihood(text) for text in valid_strings
    ) == pytest.approx(1, abs=0.01)
    assert (
        automaton.log_likelihood("x12")
        == automaton.log_likelihood("x1234")
        == -math.inf
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4)
)
def test_rule_spans_match_reference_regexes(scanner, texts):
    findings = scanner.scan(pa.array(texts, pa.string()))
    assert [
        [span[:3] for span in spans if span.kind != "format"] for spans in findings
    ] == list(map(by_rules, texts))


def test_detects_unseen_standalone_credentials_of_each_format(scanner):
    formats = {
        **secret_scan.PUBLIC_FORMATS,
        "assigned": (["acme-"], string.ascii_uppercase + string.digits, 20),
    }
    for name, (prefixes, alphabet, length) in formats.items():
        secrets = [
            make_fake_secret(seed, prefixes[-1], alphabet, length)
            for seed in range(1000, 1200)
        ]
        findings = scanner.scan(pa.array([f"sée {secret}. Then" for secret in secrets]))
        is_correct = [
            [span[:4] for span in spans] == [("format", 4, 4 + len(secrets[0]), name)]
            for spans in findings
        ]
        assert sum(is_correct) >= 190, name


def test_benign_long_strings_are_not_flagged(scanner):
    texts = [generate_text(seed, 5).replace(" ", "") for seed in range(1000, 2000)]
    texts += [
        "AbstractSingletonProxyFactoryBeanCreator",
        "usr/local/share/applications/examples/ab",
        "=" * 40,
    ]
    texts += [
        "ASIAN-PACIFIC-REGION",
        "mail0.example.com/some-long-path_name.html",
        "npm_config_registry_address",
    ]
    assert not any(scanner.scan(pa.array(texts)))


def test_detects_credential_in_url_at_end_of_long_text(spark, scanner):
    prefix = generate_text(1, 80_000, "de") + " https://example.com/hook/"
    secret = make_fake_secret(77)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prefix + secret),
        (None, prefix + secret),
    ]
    scanned_rows = secret_scan.scan_secrets(
        make_documents_df(spark, rows), scanner
    ).collect()
    assert Counter(
        (row.doc_id, *(span[:3] for span in row.spans)) for row in scanned_rows
    ) == Counter(
        [
            *((i,) for i in range(len(EDGE_CASE_TEXTS))),
            *[(None, ("format", len(prefix), len(prefix + secret)))] * 2,
        ]
    )
    assert (
        secret_scan.scan_secrets(make_documents_df(spark, []), scanner).collect() == []
    )


def test_redacts_only_detected_secrets(spark, scanner):
    text_with_secrets = f"é token = \"{'0a1b' * 10}\" and {make_fake_secret(88)}."
    redacted_df = secret_scan.redact_secrets(
        make_documents_df(
            spark, list(enumerate([text_with_secrets, *EDGE_CASE_TEXTS]))
        ),
        scanner,
        length_column="n_chars",
    )
    assert collect_row_counts(redacted_df) == collect_row_counts(
        make_documents_df(
            spark, list(enumerate(['é [REDACTED]" and [REDACTED].', *EDGE_CASE_TEXTS]))
        )
    )


def test_query_matches_reference_regexes_without_false_positives(
    spark, recorded_medium
):
    expected = Counter()
    for doc_id, text in stored_rows(recorded_medium, "documents", "doc_id", "text"):
        spans = by_rules(text)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        kind_counts = Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected[
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized_spans,
            0,
        ] += 1
    assert (
        collect_row_counts(queries.secret_findings(spark, recorded_medium)) == expected
    )
