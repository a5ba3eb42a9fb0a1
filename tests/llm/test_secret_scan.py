"""Test secret scanning against a Python regex reference. All credentials in this file are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

from roomnights.llm.secret_scan import scan_secrets
from tests.llm.corpus import documents, make_edge_case_rows

PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def find_reference_spans(text: str | None) -> tuple[tuple[str, int, int], ...]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def test_spans_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "token",
        "toKen",
        "api_key'",
        "=",
        " : ",
        '"',
        "short",
        "made/up+value",
        "AKIA",
        "0" * 11,
    ]
    fragments += [
        "AKIA" + "MADEUP" * 2,
        "ab12" * 8,
        "f" * 31,
        " ",
        "\n",
        "😀",
        "é",
        "secret=",
        "secret=token=x",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
        for doc_id in range(300)
    ]
    rows += [
        rows[0],
        (1, rows[2][1]),
        (None, rows[3][1]),
        (400, "é token=made-up-value\n" * 20_000),
    ]
    rows += [row[:2] for row in make_edge_case_rows()]
    actual = Counter(
        (
            row.doc_id,
            tuple((f.kind, f.start, f.end) for f in row.findings if f.kind != "opaque"),
        )
        for row in scan_secrets(documents(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    owners_by_text = {
        "password=copied-0123": ["a", "b", "c"],
        "password=private-0123": ["a"] * 12,
        "password=forked-0123": ["a", "b"] * 5,
        "password=shared-0123": ["a", None],
        "password=changeme-now": ["a"],
        "use MadeUp0123456789Copied": ["a", "b", "c"],
        "use MadeUp0123456789Private": ["b", "b"],
        "token=MadeUp0123456789Assigned": ["b"],
        "an incomprehensibilitiesness": ["b"],
    }
    rows = [
        (text, owner) for text, owners in owners_by_text.items() for owner in owners
    ]
    corpus_df = documents(
        spark,
        [(doc_id, text, None, owner) for doc_id, (text, owner) in enumerate(rows)] * 2,
    )
    findings_by_text = {
        rows[row.doc_id][0]: [
            (f.kind, f.verdict, f.n_owners, f.n_repositories) for f in row.findings
        ]
        for row in scan_secrets(corpus_df).collect()
    }
    assert [findings_by_text[text] for text in owners_by_text] == [
        [("assign", "example", 3, 3)],
        [("assign", "live", 1, 12)],
        [("assign", "example", 2, 10)],
        [("assign", "live", 2, 2)],
        [("assign", "placeholder", 1, 1)],
        [],
        [("opaque", "live", 1, 2)],
        [("assign", "live", 1, 1)],
        [],
    ]


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark)).count() == 0
