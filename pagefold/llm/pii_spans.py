"""PII span extraction: format validation, candidate generation and candidate features.

Every pattern in this module runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "account", "secret")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_VALUE_CHAR = r"[^\s\"',;:=]"
_CANDIDATE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,40}}+(?:{_DOT}[\w-]{{2,40}}+){{1,4}}"
        ),
    ),
    ("ip", re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])")),
    ("ip", re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])")),
    (
        "card",
        re.compile(r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?!\w)"),
    ),
    (
        "phone",
        re.compile(
            r"(?<!\w)(?:\+?1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?!\w)"
        ),
    ),
    (
        "phone",
        re.compile(
            r"(?<!\w)\+?(?:\([0-9]{2,5}\)|[0-9]{1,5})(?:[ ./-]?[0-9]{2,4}){2,5}(?!\w)"
        ),
    ),
    (
        "account",
        re.compile(
            r"(?<!\w)[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?(?!\w)"
        ),
    ),
    ("account", re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    ("secret", re.compile(r"(?a)(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{20,}+=*")),
    (
        "secret",
        re.compile(
            rf"(?<!{_VALUE_CHAR})(?={_VALUE_CHAR}*?[0-9])(?={_VALUE_CHAR}*?[A-Za-z]){_VALUE_CHAR}{{4,64}}+"
        ),
    ),
]
# Every candidate contains a trigger (a digit, "@", or a spelled-out "at" or "dot") and starts and ends near one.
_TRIGGER_PATTERNS = (
    re.compile("[0-9@][0-9@]*"),
    re.compile(r"t(?:(?<=\Wdot)\W|(?<=\Wat)[\])}])"),
    re.compile(r"DOT\W|AT[\])}]"),
)
_TRIGGER_RADIUS = 120

_CONTEXT_CHARS = 32
# Context keywords that indicate whether the following value is PII.
PII_CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "server", "address"),
    "card": ("card", "visa", "payment", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "account": ("iban", "account", "ssn", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "secret",
        "password",
        "key",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_CUES = (
    "order invoice isbn version commit checksum serial tracking total timestamp".split()
)
_CUE_GROUP = {
    cue: group
    for group, cues in [*PII_CUES.items(), ("harmless", NON_PII_CUES)]
    for cue in cues
}
_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "uk",
    "de",
    "fr",
    "es",
    "ru",
)
_WORD = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}"
)
_YEARS = re.compile(r"(?:(?:1[5-9]|20)[0-9]{2}\b\W?)+")
N_FEATURES = len(KINDS) + 30


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``, labelled with one of ``KINDS``."""

    kind: str
    start: int
    end: int


def find_validated_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping valid values of each kind. Matches that fail validation are not retried.

    Valid values are email addresses, IPv4 addresses, sequences of 14 to 19 digits that pass the Luhn check,
    and phone numbers with a leading plus sign and 10 to 15 digits.
    """
    prev_end = search_from = 0
    for domain in _DOMAIN.finditer(text):
        search_from = max(prev_end, search_from)
        start = search_from + len(
            text[search_from : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, domain.end())
        search_from = domain.start()
    if not _DIGITS.search(text):
        return
    for match in _DOTTED_QUAD.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _DIGIT_GROUPS.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _INTERNATIONAL_PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield PII candidates matched by high-recall patterns. Spans from different patterns may overlap."""
    for start, end in _find_trigger_regions(text):
        for kind, pattern in _CANDIDATE_PATTERNS:
            for match in pattern.finditer(text, start, end):
                yield Span(kind, *match.span())


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return ``N_FEATURES`` features describing a candidate's format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    groups = _DIGITS.findall(value) or [""]
    digits = "".join(groups)
    cues = [_CUE_GROUP.get(word) for word in _WORD.findall(before.lower())[-3:]]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        len(digits),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        len(set(digits)),
        sum(map(str.isalpha, value)),
        value != value.lower() and value != value.upper(),
        not value.strip(string.hexdigits),
        *(
            sum(map(value.count, chars))
            for chars in (" ", ".", "-", ":", "([{", "@", "+")
        ),
        " at " in value.lower() and "dot" not in value.lower(),
        value.lower().endswith(_TOP_LEVEL_DOMAINS),
        value.lstrip("(").startswith("0"),
        len(digits) <= 19 and passes_luhn(digits),
        all(map(_is_octet, groups)),
        span.kind == "account" and _passes_mod_97(value),
        bool(_DATE.match(value) or _YEARS.fullmatch(value)),
        "::" in value,
        span.kind in cues,
        "harmless" in cues,
        before.rstrip("\"' ").endswith((":", "=")),
        before.endswith(("/", "#", "$", "€")),
        before[-2:-1].isdigit() and before[-1] in ".,-/",
        after[1:].isdigit() and after[0] in ".,-/",
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends with a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(value: str) -> bool:
    chars = [char for char in value if char.isalnum()]
    return int("".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97 == 1


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or (len(significant) == 3 and significant <= "255")


def _find_trigger_regions(text: str) -> list[list[int]]:
    """Return the merged ``[start, end]`` regions within ``_TRIGGER_RADIUS`` characters of a trigger match."""
    regions = []
    for start, end in sorted(
        match.span()
        for pattern in _TRIGGER_PATTERNS
        for match in pattern.finditer(text)
    ):
        if regions and start - _TRIGGER_RADIUS <= regions[-1][1]:
            regions[-1][1] = end + _TRIGGER_RADIUS
        else:
            regions.append([max(start - _TRIGGER_RADIUS, 0), end + _TRIGGER_RADIUS])
    return regions
