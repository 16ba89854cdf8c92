"""Structural validation of decoded private keys and signed tokens."""

from __future__ import annotations

import base64
import json
import re

_OPENSSH_MAGIC = b"openssh-key-v1\0"
# DER tags, and the OID prefixes of the PKCS #5 and PKCS #12 encryption schemes.
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_CIPHER_FAMILIES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# The signature lengths, in bytes, of the JSON Web Signature algorithms.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256K?": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    "[RP]S(256|384|512)": range(128, 2049),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. A lone trailing character is ignored."""
    return base64.urlsafe_b64decode(text[: len(text) - (len(text) % 4 == 1)] + "==")


def detect_private_key(data: bytes, start: int = 0) -> tuple[str, int] | None:
    """Return the type and length of the private key at offset `start`, or None if there is none.

    All nested length fields must be consistent. Public keys and certificates are not secrets, so
    they are not reported.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC, start):
            return "openssh_key", _find_openssh_key_end(data, start) - start
        if not data.startswith(bytes([_SEQUENCE]), start):
            return None
        _, content, end = _parse_der_element(data, start)
        key_type = _detect_der_key_type(_parse_der_elements(content))
        return (key_type, end - start) if key_type else None
    except ValueError:
        return None


def is_signed_token(token: str) -> bool:
    """Return whether the token has a JSON header whose algorithm matches the signature length."""
    header, _, signature = token.split(".")
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else ""
    signature_length = len(decode_base64(signature))
    patterns = (
        pattern
        for pattern, lengths in _SIGNATURE_BYTES.items()
        if signature_length in lengths
    )
    return any(re.fullmatch(pattern, algorithm) for pattern in patterns)


def _detect_der_key_type(fields: list[tuple[int, bytes]]) -> str | None:
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_INTEGER] * 9 and values[0] == b"\0":
        modulus, first_prime, second_prime = (
            int.from_bytes(values[i]) for i in (1, 4, 5)
        )
        return "rsa_key" if modulus == first_prime * second_prime else None
    if tags == [_INTEGER] * 6 and values[0] == b"\0":
        return "dsa_key"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 72
    ):
        return "ec_key"
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and values[0] in (b"\0", b"\1"):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_elements(values[2])) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _CIPHER_FAMILIES
    ):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(content: bytes) -> bytes:
    fields = _parse_der_elements(content)
    return fields[0][1] if fields and fields[0][0] == _IDENTIFIER else b""


def _parse_der_elements(content: bytes) -> list[tuple[int, bytes]]:
    """Parse all of `content` as consecutive DER elements and return their (tag, value) pairs."""
    fields, offset = [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        fields.append((tag, value))
    return fields


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    (tag, length), offset = _read_bytes(data, offset, 2)
    if length & 0x80:
        length_bytes, offset = _read_bytes(data, offset, length & 0x7F)
        length = int.from_bytes(length_bytes)
    return tag, *_read_bytes(data, offset, length)


def _find_openssh_key_end(data: bytes, start: int) -> int:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            length_bytes, offset = _read_bytes(data, offset, 4)
            _, offset = _read_bytes(data, offset, int.from_bytes(length_bytes))
        return offset

    # Layout: cipher, KDF, KDF options, key count, public keys, then one string of all private keys.
    key_count_bytes, offset = _read_bytes(
        data, skip_strings(start + len(_OPENSSH_MAGIC), 3), 4
    )
    return skip_strings(offset, int.from_bytes(key_count_bytes) + 1)


def _read_bytes(data: bytes, offset: int, length: int) -> tuple[bytes, int]:
    if offset + length > len(data):
        raise ValueError("a length reaches past the end")
    return data[offset : offset + length], offset + length
