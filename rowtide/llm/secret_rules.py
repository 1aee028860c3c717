"""Versioned secret detection rules, and a kernel that applies them to a slice of texts."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc

FINDINGS_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """Detects leftmost non-overlapping matches of `pattern` whose `group` has at least `min_length` characters.

    A finding spans the whole match. The pattern must behave the same in Python and RE2: RE2's linear-time search
    prefilters the texts, and Python then finds the match offsets in the few candidates.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """An id derived from the rule's definition. Any change to the rule changes the id and triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats: private keys, JWTs, URLs with a password, and tokens for well-known services.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{6,}@"),
    SecretRule(
        "service_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{24,})",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_texts(texts: pa.Array, due: pa.Array, rules: Sequence[SecretRule]) -> pa.Array:
    """Return the findings for each text, applying only the `rules` whose versions are listed for it in `due`."""
    findings = [[] for _ in range(len(texts))]
    versions = due.flatten()
    text_indices = pc.list_parent_indices(due)
    for rule in rules:
        version = rule.version
        rows = text_indices.filter(pc.equal(versions, version))
        candidate_rows = rows.filter(
            pc.match_substring_regex(texts.take(rows), rule.pattern)
        )
        for row in candidate_rows.to_pylist():
            findings[row] += [
                (version, start, end) for start, end in rule.spans(texts[row].as_py())
            ]
    return pa.array(findings, _FINDINGS_ARROW_TYPE)
