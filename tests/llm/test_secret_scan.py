"""Tests for secret scanning and redaction. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string

from macroloom.llm import jobs
from macroloom.llm.secret_scan import (
    NoveltyScorer,
    NoveltyRule,
    build_identifier_dictionary,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    prose,
    read_stored_rows,
    with_edge_case_rows,
)

NAME_PARTS = "default session timeout request handler manager connection provider refresh".split()
CODE = """def connect(host, port):
    client = Client(host=host, port=port)
    {}
    return client
"""


def plain_matches(text):
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": (
            m
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        "access": (m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        "hex": (m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_reference_on_random_fragments_and_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        " ",
        "é🙂",
    ]
    fragments += ["\n", "AKIA"]
    fragments += ["ABCDEF", "0123456789abcdef", "0123456789abcde", "short", "x.y"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    rows = with_edge_case_rows([*texts, prose(rng, 400_000) + " secret=12345678"])
    scanned = scan_secrets(create_documents_df(spark, rows, "secrets kind")).collect()
    assert len(scanned) == len(rows) and {row.kind for row in scanned} == {"mine"}
    for row in scanned:
        assert [s[:3] for s in row.secrets if s.kind != "novel"] == plain_matches(
            row.text or ""
        )
    assert {s.kind for row in scanned for s in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }


def test_flags_random_keys_but_not_identifiers(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(16, 48))) for _ in range(100)]
    identifiers = [
        "_".join(rng.sample(NAME_PARTS, rng.randint(2, 4))) for _ in range(100)
    ]
    templates = [
        'send("Authorization: Bearer {}")',
        "signingKey({})",
        'open("db://me:{}@host")',
    ]
    texts = [
        CODE.format(rng.choice(templates).format(value)) for value in keys + identifiers
    ]
    texts += [CODE.format(f"build = '{key}'") for key in keys]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    scanned = scan_secrets(
        docs_df, NoveltyRule(build_identifier_dictionary(docs_df))
    ).collect()
    detected = {
        row.doc_id: row.text[s.start : s.end] for row in scanned for s in row.secrets
    }
    assert detected == dict(enumerate(keys))


def test_flags_long_keys_from_small_alphabets_but_not_long_identifiers(spark):
    rng = random.Random(2)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.digits,
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in (64, 128, 512, 4096)
    ]
    identifiers = ["_".join(rng.choices(NAME_PARTS, k=n)) for n in (8, 16, 64)] + [
        "AB12" * 40
    ]
    templates = [CODE, f"{prose(rng, 150)} {{}} {prose(rng, 150)}"]
    values = [value for value in keys + identifiers for _ in templates]
    texts = [
        templates[n % 2].format(f"Authorization: Bearer {v}")
        for n, v in enumerate(values)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    scanned = scan_secrets(
        docs_df, NoveltyRule(build_identifier_dictionary(docs_df))
    ).collect()
    detected = {
        row.doc_id: row.text[s.start : s.end] for row in scanned for s in row.secrets
    }
    assert detected == dict(enumerate(values[: 2 * len(keys)]))


def test_dictionary_and_context_reduce_novelty_but_exact_repeat_does_not():
    identifier = "quixoticZephyrJumble"
    text = CODE.format(f"key({identifier})")
    span = text.index(identifier), text.index(identifier) + len(identifier)
    baseline = NoveltyScorer(b"").novelty(text, *span)
    assert NoveltyScorer(b"").novelty(text + identifier, *span) == baseline
    assert (
        NoveltyScorer(b"other_jumble_quixotic_zephyr_words").novelty(text, *span)
        < baseline
    )
    assert (
        NoveltyScorer(b"").novelty(text + "quixoticZephyr, Jumble", *span)
        < baseline / 2
    )


def test_redacts_keys_anywhere_on_sensitive_or_continuation_lines(spark):
    rng = random.Random(3)
    # Random test bytes formatted to look like real keys.
    key, build_id = (base64.b64encode(rng.randbytes(24)).decode() for _ in range(2))
    pem_body = base64.encodebytes(rng.randbytes(57 * 20 + 4)).decode().strip()
    templates = [
        "password: |\n  first line\n\n  @\nother: 1",
        '{"api_key":\r\n"@"}',
        'secret = (\n"",\n"@"\n)',
        "token = \\\n@",
        "tokens:\n- none\n- @",
        'secret = """\nfirst line\n@\n"""',
        "cat > key <<EOF\nfirst line\n@\nEOF",
        "the token " + "that we use for it " * 20 + "is @",
        'use("@")  # the key we use',
        "API key\n@",
    ]
    pem_template = "-----BEGIN RSA PRIVATE KEY-----\nNote: none\n\n@\n-----END RSA PRIVATE KEY-----"
    cases = [*((template, key) for template in templates), (pem_template, pem_body)]
    non_secret_line = f"\nbuild = '{build_id}'"
    texts = [
        template.replace("@", value) + non_secret_line for template, value in cases
    ]
    redacted = (
        redact_secrets(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        template.replace("@", "[SECRET]") + non_secret_line for template, _ in cases
    ]


def test_redacts_overlapping_spans_and_preserves_clean_texts(spark):
    text_with_secrets = f"é token = {'0a' * 20} then AKIA{'Q' * 16}."
    rows = [(1, text_with_secrets), (2, "token ring"), (3, None), (4, "")]
    redacted = redact_secrets(create_documents_df(spark, rows, "masked")).collect()
    expected = [(1, "é token = [SECRET] then [SECRET]."), *rows[1:]]
    assert sort_rows(redacted) == [(*row, "mine") for row in expected]


def test_identifier_dictionary_includes_frequent_words_and_excludes_keys(spark):
    docs_df = create_documents_df(
        spark, [(1, "max_size, MAX.count x9Kq2x9Kq2 " * 2 + "size rare"), (2, None)]
    )
    assert build_identifier_dictionary(docs_df, n_words=3) == b"count_size_max"
    assert build_identifier_dictionary(create_documents_df(spark, [])) == b""
    assert scan_secrets(create_documents_df(spark, [])).count() == 0


def test_secret_spans_job_on_sample_documents(spark, folders):
    texts = dict(read_stored_rows(folders["medium"], "documents", "doc_id", "text"))
    rows = jobs.secret_spans(spark, folders["medium"]).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = [":".join(map(str, span)) for span in plain_matches(texts[row.doc_id])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
