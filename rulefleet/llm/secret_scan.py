"""Secret scans that confirm encoded candidates by their structure.

Plain patterns find assignments, access ids and long hexadecimal strings.
Encoded candidates (base64 or hexadecimal runs, armoured keys, dotted tokens)
are decoded and parsed: a key must have the nested lengths of its encoding, a
signed token a header that names its algorithm.  Only those that parse count.
What a run decodes to is searched for keys as well, so an encoded key file counts.
"""

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column

from rulefleet.llm.text import per_text

# Kinds of finds, in the order in which finds at the same place are listed.
KINDS = ("assign", "access", "hex", "key", "signed")

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
_ARMOURED = re.compile("-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----((?:[A-Za-z0-9+/=\\s]|\\\\+[nrt/])+)"
                       "-----END \\1PRIVATE KEY-----")
# Escapes of JSON strings and settings files: line ends go, slashes stay.
_ESCAPE = re.compile(r"\\+(?:[nrt]|(?=/))")
# Runs may be wrapped into lines, the last of which may be short.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?<=\\)[nrt])?([A-Za-z0-9+/_-]{48,}"
                     r"(?:\r?\n[ \t]*[A-Za-z0-9+/_-]{48,})*(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)?={0,2})")
_ANY_HEX = re.compile("(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")

_OPENSSH = b"openssh-key-v1\0"
_SEQUENCE, _INTEGER, _OCTETS = 0x30, 0x02, 0x04


def decode_base64(run: str) -> bytes:
    """The bytes of a base64 run in either alphabet; empty if it isn't one."""
    plain = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER values; None unless their lengths fill ``data``."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            extra = size & 0x7F
            if not 1 <= extra <= 4 or at + extra > len(data):
                return None
            size, at = int.from_bytes(data[at:at + extra], "big"), at + extra
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key by the structure of their encoding.

    Known are the RSA, elliptic-curve and general DER forms and the OpenSSH form.
    """
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for field in range(5):
            if at + 4 > len(data):
                return False
            size, at = int.from_bytes(data[at:at + 4], "big"), at + 4
            at += 0 if field == 3 else size  # the fourth field is the number of keys
        return at <= len(data)
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != _SEQUENCE:
        return False
    items = der_items(outer[0][1]) or []
    tags = [tag for tag, _ in items]
    if len(tags) < 2 or tags[0] != _INTEGER or items[0][1] not in (b"\0", b"\1"):
        return False
    if tags[1] == _INTEGER:
        return len(tags) >= 9 and set(tags[:9]) == {_INTEGER}
    if tags[1] == _SEQUENCE:
        return tags[2:3] == [_OCTETS] and der_items(items[1][1]) is not None
    return tags[1] == _OCTETS and len(items[1][1]) >= 16


def names_algorithm(header: str) -> bool:
    """Whether a token's first part is a JSON object that names its signature algorithm."""
    try:
        fields = json.loads(decode_base64(header))
    except ValueError:
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def _keys_in_run(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Keys in a base64 run: over all its lines, without a last one that is other text, or line by line."""
    lines = [(start + m.start(), start + m.end()) for m in re.finditer(r"[^\s]+", text[start:end])]
    for last in dict.fromkeys((len(lines), len(lines) - 1)):
        if last and holds_key(decode_base64(text[start:lines[last - 1][1]])):
            return [(start, lines[last - 1][1])]
    return [line for line in lines if len(lines) > 2 and holds_key(decode_base64(text[slice(*line)]))]


def find_keys(text: str) -> list[tuple[int, int]]:
    """Start and end of private keys: armoured, or in runs of base64 or hexadecimal digits."""
    found = []
    if "PRIVATE KEY-----" in text:
        found += [m.span() for m in _ARMOURED.finditer(text)
                  if is_private_key(decode_base64(_ESCAPE.sub("", m[2])))]
    found += [span for m in _BASE64.finditer(text) for span in _keys_in_run(text, *m.span(1))]
    found += [m.span() for m in _ANY_HEX.finditer(text) if holds_key(bytes.fromhex(m[0]))]
    return found


def holds_key(data: bytes) -> bool:
    """Whether decoded bytes are a private key or a text with one, itself encoded or not."""
    return is_private_key(data) or bool(find_keys(data.decode("latin-1")))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Finds as (kind, start, end) in code points, by start and then kind."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("key", *span) for span in find_keys(text)]
    if "eyJ" in text:
        found += [("signed", *m.span()) for m in _SIGNED.finditer(text) if names_algorithm(m[1])]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2])) if found else found


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with each find replaced by ``mark``; finds that overlap give one mark."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column) -> Column:
    """Secrets of each whole text as an array of ``kind``, ``start`` and ``end`` (exclusive).

    Places are code points.  Null and empty texts have none; every repeat of a
    secret is listed.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return per_text(lambda: find_secrets, pa.list_(span),
                    "array<struct<kind: string, start: bigint, end: bigint>>")(text)


def without_secrets(text: Column) -> Column:
    """Each whole text with its secrets replaced by a mark; null texts become empty."""
    return per_text(lambda: redact, pa.string(), "string")(text)
