"""Secret scanning tests. All keys, tokens and passwords are synthetic and grant no access."""

from __future__ import annotations

import base64
import re
import textwrap
from hashlib import sha256

from landfall.llm import queries
from landfall.llm.secret_scan import PATTERNS, scan_secrets
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import assert_rows, physical_plan

ASSIGNMENT_PATTERN = (
    r"(?ai)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FILLER = bytes(range(100, 164))


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*values):
    return [
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    ]


def make_rsa_key(modulus=3**200 * 5**140):
    return encode_der(
        0x30, *integers(0, modulus, 65537, 7**90, 3**200, 5**140, 11, 13, 17)
    )


def encode_algorithm_identifier(oid_hex):
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)), encode_der(5))


def make_openssh_key():
    def encode_ssh_strings(*values):
        return b"".join(len(value).to_bytes(4) + value for value in values)

    header = b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"")
    return header + b"\0\0\0\1" + encode_ssh_strings(FILLER, FILLER)


def encode_wrapped_base64(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def make_jwt(header, signature):
    parts = (header, b'{"sub":"nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def base_report(doc_id, text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans_csv = ",".join(span for *_, span in matches)
    counts = (
        sum(rank == rule_index for _, rank, _ in matches) for rule_index in range(3)
    )
    return doc_id, *counts, sha256(spans_csv.encode()).hexdigest(), spans_csv


def test_report_matches_regex_reference(spark, rows, corpus_dir):
    assert_rows(
        queries.secret_spans(spark, corpus_dir), [base_report(*row[:2]) for row in rows]
    )


def test_pattern_edge_cases(spark, tmp_path):
    texts = [
        f"😀é PassWord' :  \"madeup1\" apikey=short api_key={'ab12' * 6} token=token=abc",
        f"AKIA{'X' * 15} AKIA{'X' * 16} xAKIAAKIA{'0' * 30} {'f' * 23} {'F' * 30}",
        "\u017fecret=notfolded toKen=notfolded secret=\nnextline passwd==12345",
        f"{generate_text(0, 50_000)} secret: made-up-at-the-end",
    ]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    expected = [base_report(*row) for row in enumerate(texts)]
    assert_rows(queries.secret_spans(spark, data_dir), expected)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    rows = [(1, f"é token = '{'ab12' * 6}'"), (2, f"{'0' * 23}apikey=madeup")]
    spans = {1: "assign:2:35,hex:11:35", 2: "hex:0:24,assign:23:36"}
    assert_rows(
        queries.secret_spans(spark, write_corpus(tmp_path, documents=rows)),
        [
            (doc_id, 1, 0, 1, sha256(spans_csv.encode()).hexdigest(), spans_csv)
            for doc_id, spans_csv in spans.items()
        ],
    )
    redacted_df = scan_secrets(make_documents(spark, rows), "#").select(
        "doc_id", "redacted"
    )
    assert_rows(redacted_df, [(1, "é token = '#'"), (2, "#pikey=#")])


def test_confirms_only_parseable_candidates(spark):
    pkcs8 = encode_der(
        0x30,
        *integers(0),
        encode_algorithm_identifier("2a864886f70d010101"),
        encode_der(4, make_rsa_key()),
    )
    cases = [
        ("rsa_key", encode_wrapped_base64(make_rsa_key())),
        ("rsa_key", make_rsa_key().hex().upper()),
        ("pkcs8_key", encode_wrapped_base64(pkcs8, "\r\n  ")),
        ("pkcs8_key", encode_wrapped_base64(pkcs8, "\\n")),
        (
            "ec_key",
            encode_wrapped_base64(
                encode_der(0x30, *integers(1), encode_der(4, FILLER[:32]))
            ),
        ),
        (
            "dsa_key",
            encode_wrapped_base64(encode_der(0x30, *integers(0, 3**99, 5, 7, 11, 13))),
        ),
        (
            "encrypted_key",
            encode_wrapped_base64(
                encode_der(
                    0x30,
                    encode_algorithm_identifier("2a864886f70d01050d"),
                    encode_der(4, FILLER),
                )
            ),
        ),
        ("openssh_key", encode_wrapped_base64(make_openssh_key())),
        ("signed_token", make_jwt(b'{"alg":"HS256"}', FILLER[:32])),
        (
            "encoded_secret",
            encode_wrapped_base64(
                f"key: {encode_wrapped_base64(make_rsa_key())}".encode(), ""
            ),
        ),
        (None, encode_wrapped_base64(make_rsa_key()[:-1])),
        (None, encode_wrapped_base64(make_rsa_key(modulus=7**230))),
        (None, encode_wrapped_base64(make_openssh_key()[:-9])),
        (
            None,
            encode_wrapped_base64(
                encode_der(
                    0x30,
                    encode_algorithm_identifier("2a864886f70d010101"),
                    encode_der(3, FILLER),
                )
            ),
        ),
        (None, encode_wrapped_base64(FILLER * 40)),
        (None, make_jwt(b'{"alg":"HS256"}', FILLER[:40])),
        (None, make_jwt(b'{"not a header', FILLER[:32])),
    ]
    templates = ["é-----\n{}\n-----", '"é\\n{}\\n"']
    rows = [
        (n, template.format(text))
        for n, (_, text) in enumerate(cases)
        for template in templates
    ]
    for row in scan_secrets(make_documents(spark, rows)).collect():
        actual = [
            (kind, row.text[start:end])
            for kind, start, end in row.secrets
            if kind not in PATTERNS
        ]
        assert actual == [case for case in [cases[row.doc_id]] if case[0]]


def test_detects_key_after_unrelated_hex_or_base64_lines(spark):
    hashes = "\n".join(sha256(str(n).encode()).hexdigest() for n in range(20_000))
    prefixes = [
        f"commit {'5a' * 20}",
        *("Q" * n for n in range(40, 44)),
        "a" * 41,
        "QUFB" * 10,
    ]
    keys = [
        ("rsa_key", encode_wrapped_base64(make_rsa_key())),
        ("rsa_key", make_rsa_key().hex().upper()),
        ("openssh_key", encode_wrapped_base64(make_openssh_key(), "")),
    ]
    encoded_secret = (
        "encoded_secret",
        encode_wrapped_base64(encode_wrapped_base64(make_rsa_key()).encode()),
    )
    cases = [(prefix, *key) for prefix in [*prefixes, hashes] for key in keys]
    cases += [(prefix, *encoded_secret) for prefix in ("Q" * 43, "AABB" * 10)]
    rows = [(n, f"{prefix}\n{key}\n" * 2) for n, (prefix, _, key) in enumerate(cases)]
    for row in (
        scan_secrets(make_documents(spark, rows))
        .select("doc_id", "text", "secrets")
        .collect()
    ):
        actual = [
            (kind, row.text[start:end])
            for kind, start, end in row.secrets
            if kind not in PATTERNS
        ]
        assert actual == [cases[row.doc_id][1:]] * 2


def test_overlapping_secrets_are_redacted_once_without_shuffle(spark):
    two_keys = (
        f"{make_rsa_key().hex().upper()}\n{make_rsa_key().hex().upper()}\nadded text"
    )
    rows = [(1, f"é token = '{'ab12' * 8}' ok"), (2, two_keys), (3, None), (4, "plain")]
    result_df = scan_secrets(
        add_colliding_columns(make_documents(spark, rows), "secrets"), "#"
    )
    assert "Exchange" not in physical_plan(result_df)
    assert_colliding_columns_preserved(result_df)
    expected = [
        (1, "é token = '#' ok"),
        (2, "#\n#\nadded text"),
        (3, None),
        (4, "plain"),
    ]
    assert_rows(result_df.select("doc_id", "redacted"), expected)
