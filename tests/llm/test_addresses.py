"""Test host normalization against Python's standard library. All hosts are synthetic."""

import random
from ipaddress import IPv4Address, IPv6Address

from pyspark.sql.functions import format_string

from epitally.llm.addresses import extract_host
from epitally.sources.tables import create_local_df


def normalize_hosts(spark, hosts):
    hosts_df = create_local_df(spark, [(host,) for host in hosts], "host string")
    return dict(
        hosts_df.select(
            "host", extract_host(format_string("http://%s:80/", "host"))
        ).collect()
    )


def test_decodes_punycode_across_scripts(spark):
    rng = random.Random(3)
    alphabets = [
        "abc19-",
        "äöüßéñ",
        "абвгдя",
        "αβγω",
        "東京都語",
        "한국어",
        "\U00020000\U0002a6d6",
    ]
    expected = {}
    for _ in range(1500):
        letters = "".join(rng.sample(alphabets, rng.randint(1, 3)))
        label = "".join(rng.choices(letters, k=rng.randint(1, 20)))
        encoded_label = f"xn--{label.encode('punycode').decode()}"
        if not label.isascii() and len(encoded_label) <= 63:
            expected[f"www.{encoded_label}.{encoded_label.upper()}"] = (
                f"www.{label}.{label}"
            )
    assert len(expected) > 1000
    assert normalize_hosts(spark, expected) == expected


def test_normalizes_equivalent_ipv6_notations_to_same_host(spark):
    rng = random.Random(4)
    expected = {"[::]": "[0:0:0:0:0:0:0:0]", "[::FFFF:192.0.2.9]": "192.0.2.9"}
    for _ in range(300):
        groups = [f"{rng.choice([0, 0, 1, 0xA0, 0xB00, 0xC000]):x}" for _ in range(8)]
        address = IPv6Address(":".join(groups))
        dotted = ":".join([*groups[:6], str(IPv4Address(address.packed[12:]))])
        for notation in (address.compressed, address.exploded.upper(), dotted):
            expected[f"[{notation}]"] = f"[{':'.join(groups)}]"
    assert normalize_hosts(spark, expected) == expected


def test_leaves_malformed_hosts_unchanged(spark):
    invalid_labels = ["a\ud800b", "a\N{ZERO WIDTH NO-BREAK SPACE}", "\N{SNOWMAN}"]
    punycodes = [label.encode("punycode").decode() for label in invalid_labels]
    punycodes += ["", "plain-", "bcher-kv", "-kva", "9" * 58 + "a", "a" * 99]
    hosts = [f"xn--{punycode}" for punycode in punycodes]
    hosts += [
        "[]",
        "[1]",
        "[:::]",
        "[1::2::3]",
        "[12345::]",
        "[1:2:3:4::5:6:7:8]",
        "[::1.2.3.256]",
    ]
    hosts += [f"[{'1:' * 20_000}1]"]
    assert normalize_hosts(spark, hosts) == {host: host for host in hosts}
