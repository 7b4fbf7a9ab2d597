"""The host and path of a URL, each in a single spelling, from built-in functions alone."""

from collections.abc import Callable
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    conv,
    decode,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    right,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    try_url_decode,
    unhex,
    when,
)

_AUTHORITY_AND_PATH = r"^(?:(?:[a-z][a-z0-9+.-]*+:)?//)?([^/?#]*+)([^?#]*+)"
_HOST = r"^(?:(?!.*\.\.)[\p{L}\p{M}\p{N}_.-]++|\[[0-9a-f:.]++\])$"
_IPV4_NUMBER = r"(?:0x0*+[0-9a-f]{0,8}|0++[0-7]{0,11}|[1-9][0-9]{0,9})"
_IPV4 = rf"^{_IPV4_NUMBER}(?:\.{_IPV4_NUMBER}){{0,3}}$"
_IPV6_GROUPS = r"(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,7})"
_IPV6 = rf"^\[{_IPV6_GROUPS}?(?:::{_IPV6_GROUPS}?)?\]$"
_IPV4_SUFFIX = r"(?<=:)([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?=\]$)"
_IPV4_MAPPED_PREFIX = "0" * 20 + "ffff"

# The form of a Punycode label, its digits and the parameters of the code (RFC 3492).
_PUNYCODE = r"^xn--(?=.{1,59}$)(?:([a-z0-9_-]+)-)?([a-z0-9]+)$"
_PUNYCODE_DIGITS = ascii_lowercase + digits
_BASE = 36
_T_MIN = 1
_T_MAX = 26
_SKEW = 38
_DAMP = 700
_FIRST_BIAS = 72
_FIRST_CODE = 128
_DECODER_STATE_SCHEMA = (
    "struct<text: string, code: long, place: long, bias: long, damp: long,"
    " delta: long, weight: long, level: long>"
)


def extract_host(url: Column) -> Column:
    """The host in lower case, without user, port, percent-encoding or outer dots and stars.

    Punycode labels become Unicode. An IPv4 address, even one mapped into IPv6, becomes four decimal
    numbers, and another IPv6 address eight groups. What is malformed stays as it is spelt.
    """

    def respelt(name: Column) -> Column:
        labels = transform(split(name, r"\."), _decode_punycode)
        usual = (
            when(name.startswith("["), _bind_once(_ipv6_to_hex(name), _format_ipv6))
            .when(name.contains("xn--"), array_join(labels, "."))
            .when(name.rlike(_IPV4), _bind_once(_ipv4_to_hex(name), _format_ipv4))
        )
        return coalesce(usual, name)

    address = regexp_replace(
        substring_index(_extract_url_part(url, 1), "@", -1), ":[0-9]*$", ""
    )
    return _bind_once(btrim(_percent_decode(address), lit("*.")), respelt)


def is_valid_host(host: Column) -> Column:
    """Whether a result of :func:`host_of` has the form of a name or an address."""
    return host.rlike(_HOST)


def extract_path_segments(url: Column) -> Column:
    """The segments of the path in lower case, with percent-encoding and dot segments resolved."""

    def resolved(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(F.size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    named = F.filter(
        split(_percent_decode(_extract_url_part(url, 2)), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    climbed = aggregate(named, array().cast("array<string>"), resolved)
    return when(url.rlike(r"(?i)(\.|%2e){2}"), climbed).otherwise(named)


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return transform(array(value), use)[0]


def _extract_url_part(url: Column, number: int) -> Column:
    """The authority (1) or the path (2) of a URL, read as leniently as a browser does."""
    cleaned = translate(lower(trim(url)), "\\\t\n\r", "/")
    return regexp_extract(cleaned, _AUTHORITY_AND_PATH, number)


def _percent_decode(text: Column) -> Column:
    return lower(coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text))


def _ipv4_to_hex(host: Column) -> Column:
    """``7F000001`` for ``127.0.0.1``, ``0x7f.1``, ``0177.0.0.1`` or ``2130706433``; else null.

    Each number is one byte of the address, except that the last fills all that remain.
    """
    numbers = split(regexp_extract(host, _IPV4, 0), r"\.")

    def in_hexadecimal(number: Column, place: Column) -> Column:
        base = (
            when(number.startswith("0x"), 16)
            .when(number.startswith("0"), 8)
            .otherwise(10)
        )
        value = call_function("conv", translate(number, "x", "0"), base, lit(16))
        width = when(place < F.size(numbers) - 1, 2).otherwise(8 - 2 * place)
        return lpad(value, greatest(width, F.length(value)), "0")

    return _null_unless_length(array_join(transform(numbers, in_hexadecimal), ""), 8)


def _ipv6_to_hex(host: Column) -> Column:
    """The 32 hexadecimal digits of an address in brackets, or null if it is none."""

    def padded(side: Column) -> Column:
        groups = regexp_extract_all(side, lit("[0-9a-f]+"), 0)
        return array_join(transform(groups, lambda group: lpad(group, 4, "0")), "")

    def expanded(address: Column) -> Column:
        sides = transform(split(address, "::"), padded)
        head, tail = get(sides, 0), get(sides, 1)
        gap = repeat(lit("0"), greatest(32 - F.length(head) - F.length(tail), lit(4)))
        return when(address.rlike(_IPV6), coalesce(concat(head, gap, tail), head))

    ending = lower(_ipv4_to_hex(regexp_extract(host, _IPV4_SUFFIX, 1)))
    in_groups = regexp_replace(host, _IPV4_SUFFIX, overlay(ending, lit(":"), 5, 0))
    return _null_unless_length(_bind_once(coalesce(in_groups, host), expanded), 32)


def _null_unless_length(text: Column, length: int) -> Column:
    return _bind_once(text, lambda found: when(F.length(found) == length, found))


def _format_ipv4(hexadecimal: Column) -> Column:
    octets = regexp_extract_all(hexadecimal, lit(".."), 0)
    return array_join(transform(octets, lambda octet: conv(octet, 16, 10)), ".")


def _format_ipv6(hexadecimal: Column) -> Column:
    groups = array_join(regexp_extract_all(hexadecimal, lit("...."), 0), ":")
    spelt = concat(lit("["), regexp_replace(groups, r"\b0{1,3}", ""), lit("]"))
    mapped = _format_ipv4(right(hexadecimal, lit(8)))
    return when(hexadecimal.startswith(_IPV4_MAPPED_PREFIX), mapped).otherwise(spelt)


def _decode_punycode(label: Column) -> Column:
    """``bücher`` for ``xn--bcher-kva``. A label that encodes no usable name stays as it is."""

    def finished(state: Column) -> Column:
        return when(
            (state["level"] == _BASE) & is_valid_host(state["text"]), state["text"]
        )

    plain, coded = (regexp_extract(label, _PUNYCODE, group) for group in (1, 2))
    start = _init_decoder_state(plain, _FIRST_CODE, 0, _FIRST_BIAS, _DAMP)
    chars = regexp_extract_all(coded, lit("."), 0)
    return coalesce(aggregate(chars, start, _consume_digit, finished), label)


def _init_decoder_state(
    text: Column, code: Column | int, place: Column | int, bias: Column | int, damp: int
) -> Column:
    """The state of the Punycode decoder when no digit of the next number has been read."""
    return struct(*map(lit, (text, code, place, bias, damp, 0, 1, _BASE))).cast(
        _DECODER_STATE_SCHEMA
    )


def _consume_digit(state: Column, char: Column) -> Column:
    """Read one digit. A whole number says which character to insert next, and where."""
    digit = position(char, lit(_PUNYCODE_DIGITS)) - 1
    threshold = least(
        greatest(state["level"] - state["bias"], lit(_T_MIN)), lit(_T_MAX)
    )
    delta = state["delta"] + digit * state["weight"]
    # A greater weight could overflow, and this one already leads past the last character.
    weight = least(state["weight"] * (_BASE - threshold), lit(1 << 32))
    unfinished = state.withField("delta", delta).withField("weight", weight)
    unfinished = unfinished.withField("level", state["level"] + _BASE)

    size = F.length(state["text"]) + 1
    moved = state["place"] + delta
    code = state["code"] + floor(moved / size)
    place = moved % size + 1
    text = overlay(state["text"], _code_point_to_char(code), place.cast("int"), 0)
    damped = floor(delta / state["damp"])
    inserted = _init_decoder_state(
        text, code, place, _bind_once(damped + floor(damped / size), _adapt_bias), 2
    )
    return when(digit < threshold, inserted).otherwise(unfinished)


def _adapt_bias(delta: Column) -> Column:
    shrink = _BASE - _T_MIN
    steps = [(shrink * _T_MAX // 2 + 1) * shrink**n for n in range(4)]
    divisions = F.size(F.filter(lit(steps), lambda step: delta >= step))
    rest = floor(delta / F.pow(shrink, divisions))
    return _BASE * divisions + floor((shrink + 1) * rest / (rest + _SKEW))


def _code_point_to_char(code: Column) -> Column:
    exists = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return when(exists, decode(unhex(format_string("0000feff%08x", code)), "UTF-32"))
