"""Detect personally identifiable information (PII) and secrets in text."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.names import FAMILY, GIVEN_NAMES, TITLES


class Mention(NamedTuple):
    """An entity mention: its half-open character span, entity type and normalised value."""

    start: int
    end: int
    kind: str
    value: str


class _Detector(NamedTuple):
    """A cheap prefilter regex, the full regex, and a function to validate and normalise matches."""

    kind: str
    hint: str
    pattern: str
    canonical: Callable[[str], str | None]


def luhn_remainder(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(number // 10 + number % 10 for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Compute the ISO 13616 mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _normalize_digits(text: str) -> str:
    return re.sub(r"[^0-9+]", "", text)


def _normalize_card(text: str) -> str | None:
    """Accept Luhn-valid numbers and any 16-digit number, since a mistyped card is still sensitive."""
    digits = _normalize_digits(text)
    return digits if len(digits) == 16 or luhn_remainder(digits) == 0 else None


def _normalize_iban(text: str) -> str | None:
    compact = text.replace(" ", "")
    return compact if iban_remainder(compact) == 1 else None


def _normalize_ipv6(text: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return address.compressed if len(re.findall(r"\w+", text)) > 2 else None


def _normalize_mac(text: str) -> str:
    return re.sub("[:-]", "", text).lower()


def _normalize_private_key(text: str) -> str:
    return "".join(re.findall(VALUE_CHAR, text))


def _normalize_secret(text: str) -> str | None:
    """Strip trailing punctuation. Return None for placeholders such as ``******``."""
    return text.rstrip(".,;") if re.search(r"[^\W_]", text) else None


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_PHONE_DIGIT = r"(?:[ .()-]{0,2}[0-9])"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
# API key prefixes of widely used services.
API_KEY_PREFIX = r"AKIA|ASIA|AIza|gh[pousr]_|xox[abpr]-|[sr]k_(?:live|test)_|sk-"
# Prefix of every JSON Web Token.
JWT_PREFIX = "eyJ"
# Matches a character of a number or key, excluding formatting (spaces, dashes, escaped newlines).
VALUE_CHAR = r"(?<!\\)[\w+/]"
_PASSWORD = r"""([^\s"'\0]{6,})"""

# In order of precedence. Each pattern has one capturing group, which holds the entity. Lookaheads
# are bounded and long repetitions are possessive, so matching takes linear time on any input.
_DETECTORS = (
    _Detector(
        "private_key",
        "PRIVATE KEY-",
        r"-BEGIN [A-Z ]{0,20}PRIVATE KEY-++(?:\s|\\[nr])*+"
        r"((?:(?:\s|\\[nr])*+[A-Za-z0-9+/]++)++)(?:[=\s]|\\[nr])*+-++END",
        _normalize_private_key,
    ),
    _Detector(
        "secret", r"://[^/\s]*@", r"://[^/\s:@]*+:([^/\s@]++)@", _normalize_secret
    ),
    _Detector(
        "email",
        "@",
        r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@(?:[\w-]++\.)+[^\W\d_]{2,})",
        str.lower,
    ),
    _Detector(
        "secret",
        API_KEY_PREFIX,
        rf"\b((?:{API_KEY_PREFIX})(?=[\w-]{{0,32}}[0-9A-Z])[\w-]{{16,}}+)",
        str,
    ),
    _Detector(
        "secret",
        JWT_PREFIX,
        rf"(?<![\w-])({JWT_PREFIX}[\w-]{{8,}}+(?:\.[\w-]{{8,}}+){{2}})",
        str,
    ),
    _Detector(
        "secret",
        "Bearer ",
        r"\bBearer (?=\S{0,64}[0-9])([\w.~+/=-]{16,}+)",
        _normalize_secret,
    ),
    _Detector(
        "secret",
        _SECRET_NAME,
        rf"""{_SECRET_NAME}["']? ?(?:= ?["']?|: ?["']|: ?(?=\S{{0,64}}[0-9])){_PASSWORD}""",
        _normalize_secret,
    ),
    _Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        _normalize_iban,
    ),
    _Detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.",
        rf"\b(?<![0-9]\.)({_OCTET}(?:\.{_OCTET}){{3}})\b(?!\.[0-9])",
        str,
    ),
    _Detector(
        "ipv6",
        "(?i):[0-9a-f]*:",
        r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})\b",
        _normalize_ipv6,
    ),
    _Detector(
        "mac",
        "(?i)([:-][0-9a-f]{2}){5}",
        r"(?i)(?<![\w:-])((?:[0-9a-f]{2}:){5}[0-9a-f]{2}"
        r"|(?=[0-9-]{0,16}[a-f])(?:[0-9a-f]{2}-){5}[0-9a-f]{2})(?![:-]?\w)",
        _normalize_mac,
    ),
    _Detector(
        "phone",
        r"\+[0-9]",
        rf"(?<![\w+])(\+1{_PHONE_DIGIT}{{10}}|\+[0-9]{_PHONE_DIGIT}{{7,14}})\b",
        _normalize_digits,
    ),
    _Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"\b([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        _normalize_card,
    ),
    _Detector(
        "ssn",
        "-[0-9]{2}-",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _normalize_digits,
    ),
    _Detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<!\w)((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4})\b",
        _normalize_digits,
    ),
)

_GIVEN_NAME_KINDS = {
    name: kind for (_, kind), names in GIVEN_NAMES.items() for name in names
}
_TITLE_KINDS = {title: kind for kind, titles in TITLES.items() for title in titles}
_NAME_HINT = rf"(?:{'|'.join([*_GIVEN_NAME_KINDS, *_TITLE_KINDS])})\.? \p{{Lu}}"
_WORD = r"[^\W\d_]++(?:(?:-|['’](?!s\b))[^\W\d_]++)*+"
_NAME_START = rf"\b(?:({'|'.join(_TITLE_KINDS)})\.?|({'|'.join(_GIVEN_NAME_KINDS)}))"
_NAME = rf"{_NAME_START}(?=(?: [A-Z]\.)? ({_WORD})(?: ({_WORD}))?)"


def find_mentions(texts: pa.Array) -> Iterator[list[Mention]]:
    """Yield the non-overlapping mentions in each text, sorted by position."""
    hints = [*(detector.hint for detector in _DETECTORS), _NAME_HINT]
    hint_matches = np.array(
        [pc.match_substring_regex(texts, hint) for hint in hints], bool
    )
    for text, (*detector_mask, may_contain_name) in zip(texts, hint_matches.T.tolist()):
        detectors = [
            detector
            for detector, has_hint in zip(_DETECTORS, detector_mask)
            if has_hint
        ]
        yield (
            _detect_mentions(text.as_py(), detectors, may_contain_name)
            if detectors or may_contain_name
            else []
        )


def _detect_mentions(
    text: str, detectors: list[_Detector], may_contain_name: bool
) -> list[Mention]:
    mentions = []

    def record_and_mask(detector: _Detector, match: re.Match) -> str:
        """Record a mention and mask it so that it cannot interfere with a later, adjacent match."""
        value = detector.canonical(match[1])
        if not value:
            return match[0]
        start, end = match.span(1)
        if detector.kind == "secret":
            end = start + len(value)
        mentions.append(Mention(start, end, detector.kind, value))
        return (
            text[match.start() : start] + "\0" * (end - start) + text[end : match.end()]
        )

    for detector in detectors:
        text = re.sub(detector.pattern, partial(record_and_mask, detector), text)

    def match_known_secret(word: str) -> str | None:
        return value if (value := _normalize_secret(word)) in secrets else None

    # Also match unlabelled repeats of detected secrets. Skip alphabetic ones, which may be plain words.
    if secrets := {
        m.value for m in mentions if m.kind == "secret" and not m.value.isalpha()
    }:
        repeat_detector = _Detector("secret", "", _PASSWORD, match_known_secret)
        text = re.sub(
            repeat_detector.pattern, partial(record_and_mask, repeat_detector), text
        )
    return sorted([*mentions, *(_find_name_mentions(text) if may_contain_name else ())])


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Find names that start with a title or known given name, and all other mentions of their parts."""
    kind_by_name = {}
    for title, given_name, first_word, second_word in re.findall(_NAME, text):
        if (
            not first_word[0].isupper()
            or first_word == given_name
            or first_word in _TITLE_KINDS
        ):
            continue
        if given_name:
            kind_by_name[given_name.lower()] = _GIVEN_NAME_KINDS[given_name]
        if second_word[:1].isupper() and (title or first_word in _GIVEN_NAME_KINDS):
            kind_by_name[first_word.lower()] = (
                _GIVEN_NAME_KINDS.get(first_word) or _TITLE_KINDS[title]
            )
            first_word = second_word
        kind_by_name.setdefault(first_word.lower(), FAMILY)
    for match in re.finditer(rf"\b{_WORD}\b", text) if kind_by_name else ():
        if match[0][0].isupper() and match[0].lower() in kind_by_name:
            yield Mention(
                *match.span(), kind_by_name[match[0].lower()], match[0].lower()
            )
