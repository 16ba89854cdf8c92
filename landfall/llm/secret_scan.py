"""Detect and redact credentials by regex matching and by decoding and validating candidates.

The scan is map-only. A vectorized prefilter selects the few texts that contain a candidate.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    isnotnull,
    make_valid_utf8,
    when,
)

from landfall.llm import arrays, key_formats
from landfall.llm.frames import PassthroughColumns, split_around_spans

# Secret kinds detected by regex alone: (pattern capturing the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
# Maximum recursion depth when a decoded candidate itself contains encoded text.
MAX_NESTING_DEPTH = 2

_PREFILTER_PATTERN = "(?i:passw|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_-]{24}"
_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_JWT_PATTERN = r"(?a)(?:(?<![\w-])|(?<=\\n))(?=(e[\w-]{10,}\.[\w-]*\.[\w-]{43,}))"
_PLAIN_TEXT_PATTERN = re.compile(rb"[\t-\r -~]*")
# (digit pattern, bits per digit, decoder) for each encoding.
_ENCODINGS = (
    ("[A-Za-z0-9+/]", 6, key_formats.decode_base64),
    ("[0-9A-Fa-f]", 4, lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2])),
)
_SCAN_SCHEMA = """struct<
    secrets: array<struct<kind: string, start: long, end: long>>,
    covered: array<struct<start: long, end: long>>
>"""


def scan_secrets(docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """Add the detected ``secrets`` and the ``redacted`` text to each input row.

    A secret has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Secrets are sorted
    by start, then in `PATTERNS` order, and may overlap. The scan also detects base64 or hex private
    keys (``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key`` and
    ``openssh_key``), ``signed_token``, and ``encoded_secret`` for any of these in a nested encoding.
    These kinds are reported only if they decode and parse.

    A regex match is reported with its full span, so an ``assign`` span starts at the name, such as
    ``password``, although only the value is replaced.

    Each row is scanned independently and in full, regardless of its id or length. A null text has
    no secrets and stays null. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "text")
    scanned = passthrough.rows.withColumn(
        "scan", arrow_udf(_scan_batch, _SCAN_SCHEMA)(make_valid_utf8("text"))
    )
    segments = split_around_spans(make_valid_utf8("text"), col("scan.covered"))
    redacted = when(isnotnull("text"), array_join(segments, replacement))
    scanned = scanned.withColumns(
        {"secrets": col("scan.secrets"), "redacted": redacted}
    )
    return passthrough.restore(scanned, "secrets", "redacted")


def _scan_batch(texts: pa.Array) -> pa.Array:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    findings = [
        (row, *secret)
        for row in candidate_rows
        for secret in _find_secrets(texts[row].as_py())
    ]
    kinds = pa.array([kind for _, kind, *_ in findings], pa.string())
    row, start, value_start, end = (
        np.array([finding[i] for finding in findings], np.int64) for i in (0, 2, 3, 4)
    )
    merged_starts, merged_ends = arrays.merge_spans(
        row << 32 | value_start, row << 32 | end
    )
    redaction_spans = arrays.build_struct_array(
        start=merged_starts & 0xFFFFFFFF, end=merged_ends & 0xFFFFFFFF
    )
    secrets = arrays.build_struct_array(kind=kinds, start=start, end=end)
    return arrays.build_struct_array(
        secrets=arrays.build_list_array(secrets, row, len(texts)),
        covered=arrays.build_list_array(
            redaction_spans, merged_starts >> 32, len(texts)
        ),
    )


def _find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """Return (kind, start, value start, end) for each secret in the text."""
    regex_matches = [
        (kind, match.start(), *match.span(1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    validated = [
        (kind, start, start, end)
        for kind, start, end in _find_validated_secrets(text, MAX_NESTING_DEPTH)
    ]
    return sorted([*regex_matches, *validated], key=lambda secret: secret[1])


def _find_validated_secrets(
    text: str, max_depth: int
) -> Iterator[tuple[str, int, int]]:
    for match in re.finditer(_JWT_PATTERN, text):
        if key_formats.is_signed_token(match[1]):
            yield "signed_token", *match.span(1)
    for digit_pattern, digit_bits, decode in _ENCODINGS:
        for run in re.finditer(
            f"{digit_pattern}{{40,}}(?:{_LINE_BREAK_PATTERN}{digit_pattern}+)*", text
        ):
            lines = re.compile(
                f"(?:{_LINE_BREAK_PATTERN})?({digit_pattern}+)"
            ).finditer(text, *run.span())
            line_spans = [line.span(1) for line in lines]
            # If the run follows an escaped newline, exclude the "n" of the escape sequence.
            if text[run.start() - 1 : run.start() + 1] == r"\n":
                line_spans[0] = (run.start() + 1, line_spans[0][1])
            yield from _find_keys_in_encoded_run(
                text, line_spans, digit_bits, decode, max_depth
            )


def _find_keys_in_encoded_run(
    text: str,
    line_spans: list[tuple[int, int]],
    digit_bits: int,
    decode,
    max_depth: int,
) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each key in a run of base64 or hex lines.

    A key may start on any line, and its parsed length determines where it ends. Digits decode to
    whole bytes in fixed-size groups, so the run is decoded once per distinct alignment of a line
    start within a group, rather than once per line.
    """
    digits = "".join(text[start:end] for start, end in line_spans)
    line_offsets = list(
        accumulate((end - start for start, end in line_spans), initial=0)
    )
    group_size = math.lcm(digit_bits, 8) // digit_bits
    decoded = {}
    scanned_until = {}
    line_index = 0
    while line_index < len(line_spans):
        alignment = line_offsets[line_index] % group_size
        if alignment not in decoded:
            decoded[alignment] = decode(digits[alignment:])
        data = decoded[alignment]
        byte_offset = (line_offsets[line_index] - alignment) * digit_bits // 8
        key = key_formats.detect_private_key(data, byte_offset)
        if not key and max_depth and byte_offset >= scanned_until.get(alignment, 0):
            # Scan each decoded buffer in full once. Text starting on a later line is also scanned
            # separately, since the preceding bytes could be mistaken for its leading digits.
            text_end = _PLAIN_TEXT_PATTERN.match(data, byte_offset).end()
            payload = data[
                byte_offset : text_end if alignment in scanned_until else len(data)
            ]
            scanned_until[alignment] = text_end
            if any(_find_validated_secrets(payload.decode("latin-1"), max_depth - 1)):
                key = "encoded_secret", len(payload)
        if not key:
            line_index += 1
            continue
        kind, length = key
        start, end_offset = line_spans[line_index][0], line_offsets[
            line_index
        ] + math.ceil(8 * length / digit_bits)
        line_index = bisect_left(line_offsets, end_offset)
        end = line_spans[line_index - 1][1] - (line_offsets[line_index] - end_offset)
        yield kind, start, (
            re.compile("={0,2}").match(text, end).end() if digit_bits == 6 else end
        )
