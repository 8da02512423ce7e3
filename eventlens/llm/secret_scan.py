"""Secret detection in text, using regex rules and automata trained on labelled credentials.

The rules match credentials by their context or by a fixed pattern. The automata catch those that
appear without context: every long string is scored by its likelihood ratio between a learned format
and a background model of non-secret strings.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from eventlens.folders import Workspace
from eventlens.llm.automata import Automaton, BackgroundModel, learn_automaton
from eventlens.llm.examples import sample_per_label
from eventlens.llm.workers import map_batches, make_text_udf


class Rule(NamedTuple):
    """A regex rule. A match is reported if capture group ``value`` has at least ``min_length`` characters."""

    pattern: str
    value: int
    min_length: int


# A value assigned to a secret-like name, an access key id, and a long hexadecimal string.
RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": Rule(r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": Rule(r"[0-9a-f]{16,}", 0, 16),
}
LEARNED_KIND = "format"
FINDING_KINDS = (*RULES, LEARNED_KIND)

# A candidate string to score, and the components to fall back on if it is a path or a dotted name.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
CANDIDATE_PART_PATTERN = re.compile(r"[A-Za-z0-9+_-]{16,}")

# Publicly documented token formats: the possible prefixes, and the alphabet and length of the rest.
_BASE62 = string.ascii_letters + string.digits
PUBLIC_FORMATS = {
    "aws_access_key_id": (("AKIA", "ASIA"), string.ascii_uppercase + "234567", 16),
    "aws_secret_access_key": (("",), _BASE62 + "+/", 40),
    "github_token": (("ghp_", "gho_", "ghs_"), _BASE62, 36),
    "gitlab_token": (("glpat-",), _BASE62 + "_-", 20),
    "google_api_key": (("AIza",), _BASE62 + "_-", 35),
    "npm_token": (("npm_",), _BASE62, 36),
    "stripe_key": (("sk_live_", "rk_live_"), _BASE62, 24),
}

MAX_FORMATS = 100
MAX_EXAMPLE_LENGTH = 128
BATCH_BYTES = 1 << 22

SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, format: STRING, score: DOUBLE>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "score": pa.float64(),
    }
)


class Span(NamedTuple):
    """A finding, with code point offsets (``end`` exclusive) and the best-matching learned format."""

    kind: str
    start: int
    end: int
    format: str | None
    score: float | None


@dataclass(frozen=True)
class SecretScanner:
    """Scanner with learned formats. ``min_score`` is the minimum log2 likelihood ratio of a reported candidate."""

    formats: Mapping[str, Automaton]
    ordinary: BackgroundModel
    min_score: float

    def best_format(self, value: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its log-likelihood ratio in bits, if any format accepts ``value``."""
        log_likelihoods = (
            (automaton.log_likelihood(value), name)
            for name, automaton in self.formats.items()
        )
        best, name = max(log_likelihoods, default=(-math.inf, None))
        return (
            (name, best - self.ordinary.log_likelihood(value))
            if best > -math.inf
            else (None, None)
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the findings of each text, sorted by start offset and then in ``FINDING_KINDS`` order."""
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, rule_matches, candidates in _iter_matches(texts):
            spans = [
                Span(kind, *match.span(), *self.best_format(match[RULES[kind].value]))
                for kind, match in rule_matches
            ]
            for candidate in candidates:
                spans += self._judge(candidate)
            findings[row] = sorted(
                spans, key=lambda span: (span.start, FINDING_KINDS.index(span.kind))
            )
        return findings

    def _judge(self, candidate: re.Match) -> list[Span]:
        name, score = self.best_format(candidate[0])
        if name is not None and score >= self.min_score:
            return [Span(LEARNED_KIND, *candidate.span(), name, score)]
        parts = CANDIDATE_PART_PATTERN.finditer(candidate.string, *candidate.span())
        return [
            span
            for part in parts
            if part.span() != candidate.span()
            for span in self._judge(part)
        ]


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Extract labelled ``format, value`` examples from a corpus, for :func:`learn_formats`.

    Assigned values are examples of corpus-specific credentials, which can then be detected without a
    preceding secret-like name. Values without a digit are skipped as words or variable names.
    Long strings that match no rule are background examples and have a null format.
    """

    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        examples = set()
        for _, rule_matches, candidates in _iter_matches(batch["text"]):
            assigned_values = (
                match[RULES[kind].value]
                for kind, match in rule_matches
                if kind == "assign"
            )
            examples.update(
                ("assigned", value)
                for value in assigned_values
                if any(map(str.isdigit, value))
            )
            examples.update((None, candidate[0]) for candidate in candidates)
        labelled = pa.array(
            list(examples), pa.struct({"format": pa.string(), "value": pa.string()})
        )
        return pa.RecordBatch.from_struct_array(labelled)

    return map_batches(
        docs.select("text"),
        label_batch,
        "format STRING, value STRING",
        "text",
        BATCH_BYTES,
    )


def generate_public_examples(count: int = 300) -> dict[str, list[str]]:
    """Generate random strings for each of the ``PUBLIC_FORMATS`` with a fixed seed. None is a real credential."""
    rng = random.Random(0)
    return {
        name: [
            rng.choice(prefixes) + "".join(rng.choices(alphabet, k=length))
            for _ in range(count)
        ]
        for name, (prefixes, alphabet, length) in PUBLIC_FORMATS.items()
    }


def learn_formats(
    labelled_df: DataFrame,
    known: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = 1000,
    min_score: float = 20.0,
) -> SecretScanner:
    """Learn one automaton per ``format`` from at most ``max_examples`` of its values, sampled by hash.

    Values with a null format train the background model. ``known`` adds examples by format, such as
    those from :func:`generate_public_examples`. Duplicates count once. Values that are null, empty,
    longer than ``MAX_EXAMPLE_LENGTH`` or contain non-credential characters are ignored.
    """
    is_valid = col("value").rlike(rf"\A[A-Za-z0-9+/_.=-]{{1,{MAX_EXAMPLE_LENGTH}}}\z")
    with Workspace(labelled_df.sparkSession, "formats") as workspace:
        valid_df = workspace.save(labelled_df.select("format", "value").where(is_valid))
        sampled_rows = sample_per_label(
            valid_df, "format", "value", max_examples, MAX_FORMATS
        ).collect()
    examples = defaultdict(list)
    for name, value, _ in sorted(sampled_rows, key=lambda row: row.draw):
        if len(examples[name]) < max_examples:
            examples[name].append(value)
    for name, values in (known or {}).items():
        examples[name] += values
    background = BackgroundModel(examples.pop(None, []))
    return SecretScanner(
        {name: learn_automaton(values) for name, values in examples.items()},
        background,
        min_score,
    )


def build_corpus_scanner(docs: DataFrame) -> SecretScanner:
    """Build a scanner from the public formats and the values assigned to secret-like names in ``docs``."""
    return learn_formats(label_by_rules(docs), known=generate_public_examples())


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add ``spans``, the findings in each row's full ``text`` as a list of :class:`Span`, without a shuffle.

    Each rule reports the full span of its leftmost non-overlapping matches; matches of different
    rules may overlap. Candidates not covered by rule matches become spans of kind ``format`` if they
    reach the score threshold.

    A null or empty text has no findings. All rows, including duplicates, and all other columns are
    preserved; an existing ``spans`` column is replaced.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_scanner.value.scan(texts), pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn(
        "spans",
        make_text_udf(docs.sparkSession, scan_batch, SPANS_SCHEMA, BATCH_BYTES)("text"),
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Redact the findings of :func:`scan_secrets` in ``text``, merging overlapping ones into one placeholder.

    If ``length_column`` exists in ``docs``, it is updated with the length of each redacted text. Rows
    without findings, including null texts, and all other columns are unchanged.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)

    def redact_batch(texts: pa.Array) -> pa.Array:
        findings = enumerate(broadcast_scanner.value.scan(texts))
        redacted = [
            (
                _redact_spans(_decode_text(texts, row), spans, placeholder)
                if spans
                else None
            )
            for row, spans in findings
        ]
        return pa.array(redacted, pa.string())

    redact_udf = make_text_udf(docs.sparkSession, redact_batch, "STRING", BATCH_BYTES)
    doc = col("doc").withField("text", coalesce("changed", "doc.text"))
    if length_column in docs.columns:
        doc = doc.withField(
            length_column, coalesce(F.length("changed"), col("doc")[length_column])
        )
    return (
        docs.select(struct("*").alias("doc"), redact_udf("text").alias("changed"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _iter_matches(
    texts: pa.Array,
) -> Iterator[tuple[int, list[tuple[str, re.Match]], list[re.Match]]]:
    """Yield the row index, the rule matches and the candidates they do not cover, for each matching text."""
    # Prefilter with Arrow: it cannot list matches, but it rejects most texts many times faster than ``re``.
    has_match = {
        pattern: pc.match_substring_regex(texts, pattern)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        for pattern in [CANDIDATE_PATTERN, *(rule.pattern for rule in RULES.values())]
    }

    def find_matches(pattern: str, row: int, text: str) -> Iterator[re.Match]:
        return re.finditer(pattern, text if has_match[pattern][row] else "", re.ASCII)

    for row in np.flatnonzero(np.any(list(has_match.values()), axis=0)).tolist():
        text = _decode_text(texts, row)
        rule_matches = [
            (kind, match)
            for kind, rule in RULES.items()
            for match in find_matches(rule.pattern, row, text)
            if len(match[rule.value]) >= rule.min_length
        ]
        covered = np.zeros(len(text), bool)
        for _, match in rule_matches:
            covered[slice(*match.span())] = True
        candidates = [
            match
            for match in find_matches(CANDIDATE_PATTERN, row, text)
            if not covered[slice(*match.span())].all()
        ]
        yield row, rule_matches, candidates


def _decode_text(texts: pa.Array, row: int) -> str:
    return texts[row].as_buffer().to_pybytes().decode(errors="replace")


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
