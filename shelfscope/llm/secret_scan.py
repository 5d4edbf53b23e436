"""Scanning texts for secrets: patterns propose spans, and encoded ones are confirmed by their structure.

Three patterns find assignments to credential names, access key ids and long hexadecimal strings. Longer
base64 and hexadecimal candidates are decoded and reported only when they parse: a private key whose
nested lengths add up, or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.arrow_columns import with_arrow_columns

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("key", "signed_token")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: What may stand inside an encoded key: a line break, real or escaped, with indentation, and the escape of a slash.
BREAK = r"(?:[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*|\\+(?=/))"
BREAKS = re.compile(BREAK)
#: No private key takes fewer bytes.
LEAST_KEY = 29
PADDING = re.compile("={0,2}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


class Encoding(NamedTuple):
    """How bytes are written as letters, ``letters`` of them for every ``size`` bytes.

    ``start`` finds a key in a text, ``head`` each place in unbroken letters where one may begin.
    """

    start: re.Pattern
    head: re.Pattern
    run: re.Pattern
    letters: int
    size: int
    decode: Callable[[str], bytes]


def decode_base64(letters: str) -> bytes:
    # A single letter left over at the end holds no whole byte.
    whole = letters[: len(letters) - (len(letters) % 4 == 1)]
    return base64.b64decode(whole + "=" * (-len(whole) % 4))


def unbroken(letter: str) -> re.Pattern:
    """Letters of an encoding, on one line or wrapped."""
    return re.compile(f"{letter}++(?:{BREAK}{letter}++)*+")


#: Encoded keys start with a DER sequence (0x30) and its length, or with the name of the OpenSSH format.
BASE64 = Encoding(
    re.compile(r"M[A-I][A-Za-z0-9+/]{14}|b3BlbnNzaC1rZXktdjE"), re.compile("M[A-I]|b3BlbnNzaC1rZXktdjE"),
    unbroken("[A-Za-z0-9+/]"), 4, 3, decode_base64,
)
#: In hexadecimal digits the version that follows the length (0x02 0x01) can be asked for as well.
HEX_HEAD = re.compile("30(?=(?:[0-7]D|81DD|82D{4}|83D{6}|84D{8})0201)".replace("D", "[0-9A-Fa-f]"))
HEXADECIMAL = Encoding(
    HEX_HEAD, HEX_HEAD, unbroken("[0-9A-Fa-f]"), 2, 1, lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2])
)


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that make up ``data``; None unless their lengths fill it exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length = int.from_bytes(data[at : at + width])
            at += width
        if at + length > len(data):
            return None
        items.append((tag, data[at : at + length]))
        at += length
    return items


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a private key: RSA or DSA numbers, an elliptic-curve key, PKCS #8 or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each behind its length
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data) and int.from_bytes(data[at : at + 4]) == 1
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_items(outer[0][1])
    if not parts or len(parts) < 2 or parts[0][0] != INTEGER or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts]
    if tags[1] == SEQUENCE:
        algorithm = der_items(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and len(tags) > 2 and tags[2] == OCTETS
    return tags[1] == OCTETS or len(tags) >= 6 and set(tags[:6]) == {INTEGER}


def key_size(data: bytes, start: int) -> int:
    """How many bytes the key at ``start`` takes by its own lengths; 0 if none starts there.

    An OpenSSH key that is cut off counts as far as it goes.
    """
    left = len(data) - start
    if data.startswith(b"openssh-key-v1\0", start):
        at = start + 15
        for part in range(6):  # cipher, key derivation, its options, the number of keys, public and private part
            at += 4 + (part != 3) * int.from_bytes(data[at : at + 4])
        return min(at - start, left)
    if left < LEAST_KEY or data[start] != SEQUENCE:
        return 0
    length = data[start + 1]
    width = length & 0x7F if length & 0x80 else 0
    body = start + 2 + width
    if width > 4 or not data.startswith(bytes([INTEGER, 1]), body):  # every key begins with its version
        return 0
    size = 2 + width + (int.from_bytes(data[start + 2 : body]) if width else length)
    return size if LEAST_KEY <= size <= left else 0


def encoded_keys(text: str, encoding: Encoding) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64 or hexadecimal digits, on one line or wrapped.

    A key ends where its own length says, so text that follows it on the next line is left alone.
    """
    at = 0
    while begin := encoding.start.search(text, at):
        run = encoding.run.match(text, begin.start())
        at = run.end()
        gaps = [m.span() for m in BREAKS.finditer(text, run.start(), at)]
        starts, ends = [run.start(), *[end for _, end in gaps]], [*[start for start, _ in gaps], at]
        letters = "".join([text[i:j] for i, j in zip(starts, ends, strict=True)])
        before = [0, *accumulate(j - i for i, j in zip(starts, ends, strict=True))]

        def place(letter: int, starts: list[int] = starts, before: list[int] = before) -> int:
            line = bisect_right(before, letter) - 1
            return starts[line] + letter - before[line]

        decoded: dict[int, bytes] = {}
        done = 0
        for start in (m.start() for m in encoding.head.finditer(letters)):
            if start < done:
                continue
            block, shift = divmod(start, encoding.letters)
            if shift not in decoded:
                decoded[shift] = encoding.decode(letters[shift:])
            data, first = decoded[shift], block * encoding.size
            size = key_size(data, first)
            if size and is_private_key(data[first : first + size]):
                done = start - (-size * encoding.letters // encoding.size)
                end = place(done - 1) + 1
                yield place(start), end + len(PADDING.match(text, end)[0][: -(done - start) % encoding.letters])


def is_signed_token(text: str) -> bool:
    """Whether the first part decodes to a JSON object that names an algorithm."""
    header = text.partition(".")[0]
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):  # not base64, not JSON, or nested beyond what a header ever is
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every secret, in order of start and then kind, in code points.

    The plain substring tests only skip patterns that cannot match.
    """
    found = []
    folded = text.lower()
    if any(name in folded for name in ASSIGNED_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(start, 3, end) for encoding in (BASE64, HEXADECIMAL) for start, end in encoded_keys(text, encoding)]
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found)


def scan_secrets(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, the kind, start and end (exclusive, in code points) of every secret in a whole text.

    A null or empty text has none; equal texts have equal spans. ``keep`` names the columns to carry
    along; a column of ``df`` named ``secrets`` is replaced.
    """
    element = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def make():
        def scan(column):
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(t or "")]
                for t in column.to_pylist()
            ]
            return [pa.array(spans, type=pa.list_(element))]

        return scan

    return with_arrow_columns(df, text, f"secrets {SPANS}", make, keep)


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret, and secrets that overlap together, replaced by ``mark``."""
    parts, at, open_to = [], 0, -1
    for start, _, end in find_secrets(text):
        if start >= open_to:
            parts += [text[at:start], mark]
        open_to = at = max(end, open_to)
    return "".join([*parts, text[at:]])


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in column ``text``, keeping all rows and columns; null texts stay null."""
    make = lambda: lambda column: [[None if t is None else redact(t) for t in column.to_pylist()]]
    return with_arrow_columns(df, text, f"`{text}` string", make).select(*[f"`{c}`" for c in df.columns])
