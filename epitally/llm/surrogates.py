"""Format-preserving surrogate values for PII entities, derived from a secret key.

A surrogate is deterministic given the key, the entity and the attempt number. Later attempts are
longer, so even a format with few possible values cannot be exhausted.
"""

import hmac
import random
import re
import unicodedata
from itertools import count
from string import ascii_letters, digits

from epitally.llm import names
from epitally.llm.entities import (
    API_KEY_PREFIX,
    VALUE_CHAR,
    JWT_PREFIX,
    iban_remainder,
    luhn_remainder,
)

_NAME_KINDS = (names.FEMALE, names.MALE, names.UNGENDERED, names.FAMILY)
_ATTEMPTS_PER_LENGTH = 8
# A key's issuer prefix and a phone number's country or trunk prefix are not identifying.
_PRESERVED_PREFIXES = {
    "secret": f"{API_KEY_PREFIX}|{JWT_PREFIX}|",
    "phone": r"\+[17]|\+..|0|",
}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a candidate replacement for ``value`` in the same canonical form."""
    rng = _make_keyed_rng(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind in _NAME_KINDS:
        return _generate_name(rng, kind, value, attempt)
    if kind == "email":
        local_part, domain, tld = re.fullmatch(r"(.*)@(.*)\.(.*)", value).groups()
        # Addresses with the same domain get the same surrogate domain.
        domain = _randomize_chars(_make_keyed_rng(key, "domain", domain, 0), domain)
        return (
            f"{_randomize_chars(rng, local_part + 'x' * extra_length)}@{domain}.{tld}"
        )
    if kind == "ipv4":
        return _generate_ipv4(rng, value, extra_length)
    if kind == "ipv6":
        return _randomize_hex(rng, ":".join(["ffff"] * 8) if extra_length else value)
    if kind == "mac":
        return rng.randbytes(6).hex()
    value += "0" * extra_length
    if kind == "private_key":
        # Preserving each character's class would leak enough bits to recover the key.
        return "".join(rng.choices(f"{ascii_letters}{digits}+/", k=len(value)))
    if kind == "card":
        payload = value[0] + _randomize_chars(rng, value[1:-1])
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = _randomize_chars(rng, value[4:])
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind == "secret" and re.fullmatch(
        "(?=.*[a-f])[0-9a-f]+|(?=.*[A-F])[0-9A-F]+", value
    ):
        randomized = _randomize_hex(rng, value)
        return randomized.upper() if value.isupper() else randomized
    prefix = re.match(_PRESERVED_PREFIXES.get(kind, ""), value)[0]
    return prefix + _randomize_chars(rng, value[len(prefix) :])


def match_mention_format(mention: str, kind: str, replacement: str) -> str:
    """Format a surrogate to match the case, spacing and punctuation of an entity mention."""
    if kind in ("card", "iban", "mac", "phone", "private_key", "ssn"):
        chars = iter(
            replacement.upper() if kind == "mac" and mention.isupper() else replacement
        )
        return re.sub(VALUE_CHAR, lambda _: next(chars), mention) + "".join(chars)
    if kind == "secret":
        return replacement
    if mention.isupper():
        return replacement.upper()
    return replacement.title() if kind in _NAME_KINDS else replacement


def _make_keyed_rng(key: bytes, kind: str, value: str, attempt: int) -> random.Random:
    return random.Random(
        hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256")
    )


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _randomize_chars(rng: random.Random, text: str) -> str:
    """Replace each letter and digit with a random one of the same script and case; keep the rest."""

    def randomize_char(char: str) -> str:
        char_class = unicodedata.category(char), _unicode_script(char)
        candidates = (chr(ord(char) & ~0x7F | rng.getrandbits(7)) for _ in count())
        return next(
            c
            for c in candidates
            if (unicodedata.category(c), _unicode_script(c)) == char_class
        )

    return "".join(randomize_char(char) if char.isalnum() else char for char in text)


def _randomize_hex(rng: random.Random, text: str) -> str:
    """Randomize each hex group, avoiding leading zeros so that equal addresses are equal strings."""

    def randomize_group(match: re.Match) -> str:
        min_value = 16 ** (len(match[0]) - 1)
        return f"{rng.randrange(min_value, 16 * min_value):x}"

    return re.sub(r"\w+", randomize_group, text)


def _generate_ipv4(rng: random.Random, address: str, extra_length: int) -> str:
    if extra_length > 2:
        return _randomize_hex(rng, ":".join(["ffff"] * 8))
    ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    octet_ranges = (
        range(256) if extra_length else ranges_by_width[len(octet)]
        for octet in address.split(".")
    )
    return ".".join(str(rng.choice(octet_range)) for octet_range in octet_ranges)


def _generate_name(rng: random.Random, kind: str, name: str, attempt: int) -> str:
    """Generate a name of the same script and gender, trying real names first for common names."""
    script = _unicode_script(name[0])
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if attempt < 2 and name.title() in names.GIVEN_NAMES.get((script, kind), ()):
        return rng.choice(names.GIVEN_NAMES[script, kind]).lower()
    if script not in names.CONSONANTS_AND_VOWELS:
        return _randomize_chars(rng, name + name[0] * extra_length)
    consonants, vowels = names.CONSONANTS_AND_VOWELS[script]
    matching_suffixes = [
        candidate
        for candidate in names.FAMILY_NAME_SUFFIXES
        if name.endswith(candidate)
    ] or [""]
    suffix = rng.choice(
        names.GIVEN_NAME_SUFFIXES.get((script, kind), matching_suffixes[:1])
    )
    n_syllables = max(2, (len(name) - len(suffix)) // 2) + extra_length
    return (
        "".join(map(rng.choice, [consonants, vowels] * n_syllables + [consonants]))
        + suffix
    )
