"""Test the as-of join against a per-capture replay of the filter lists. All hosts and lists are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import to_date

from epitally.llm.url_filters import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from epitally.sources.tables import create_local_df
from tests.llm.corpus import to_multiset, with_conflicting_columns

ONE_MICROSECOND = timedelta(microseconds=1)
ACTIONS = ["remove", "allow", "block"]


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


def make_filter_entries_df(spark, records):
    timestamp_fields = "listed_at timestamp_ntz, expires_at timestamp_ntz"
    schema = f"list_name string, pattern string, action string, {timestamp_fields}"
    return with_conflicting_columns(create_local_df(spark, records, schema))


def make_captures_df(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, records, "url string, fetched_at timestamp_ntz")
    )


def reference_filter_decision(entries, url, fetched_at):
    latest_entries = {}
    for list_name, rule, action, start, end in entries:
        (rule_host, rule_path), (url_host, url_path) = rule.split("/", 1), url.split(
            "/", 1
        )
        path_matches = not rule_path or f"{url_path}/".startswith(f"{rule_path}/")
        if (
            f".{url_host}".endswith(f".{rule_host}")
            and path_matches
            and start <= fetched_at
        ):
            entry = start, ACTIONS.index(action), end or datetime.max
            latest_entries[list_name, rule] = max(
                entry, latest_entries.get((list_name, rule), entry)
            )
    active_rules = [
        (-rule.index("/"), -len(rule), -action, list_name, rule)
        for (list_name, rule), (_, action, end) in latest_entries.items()
        if action and fetched_at < end
    ]
    if not active_rules:
        return "unlisted", None, None
    *_, action, list_name, rule = min(active_rules)
    return f"{ACTIONS[-action]}ed", rule, list_name


def test_as_of_join_matches_reference_replay(spark, either_size):
    rng = random.Random(5)
    hosts = [
        "example.org",
        "a.example.org",
        "b.a.example.org",
        "aa.example.org",
        "other.test",
    ]

    def random_url():
        return f"{rng.choice(hosts)}/{rng.choice(['', 'x', 'x/y', 'xy', 'x/y/z'])}"

    def random_timestamp():
        return day(rng.choice([-20_000, 0, 69])) + ONE_MICROSECOND * rng.randrange(
            8 ** rng.randrange(16)
        )

    entries = [
        (
            rng.choice("pq"),
            random_url(),
            rng.choice(ACTIONS),
            random_timestamp(),
            random_timestamp() if i % 2 else None,
        )
        for i in range(300)
    ]
    captures = [(random_url(), random_timestamp()) for _ in range(600)]
    classified_df = classify_captures(
        make_captures_df(spark, captures), make_filter_entries_df(spark, entries)
    )
    result_df = classified_df.select(
        "url", "fetched_at", "verdict", "rule", "list_name"
    )
    assert to_multiset(result_df) == to_multiset(
        (*capture, *reference_filter_decision(entries, *capture))
        for capture in captures
    )


def test_builds_half_open_validity_intervals(spark):
    changes = [
        ("block", 1, None),
        ("BLOCK", 1, None),
        ("remove", 3, None),
        ("allow", 5, 6),
    ]
    changes += [
        ("block", 8, None),
        ("remove", 8, None),
        ("allow", None, None),
        ("wave", 9, None),
    ]
    entries = [
        (None, "HTTP://Bad.Example/", action, day(start), day(end))
        for action, start, end in changes
    ]
    entries += [
        ("p", pattern, "block", day(0), None) for pattern in (None, "", "/path", "a b")
    ]
    intervals = (
        build_validity_intervals(make_filter_entries_df(spark, entries))
        .toArrow()
        .to_pylist()
    )
    expected_intervals = [
        ("allow", None, 1),
        ("block", 1, 3),
        ("allow", 5, 6),
        ("block", 8, None),
    ]
    assert to_multiset(tuple(row.values()) for row in intervals) == to_multiset(
        (
            None,
            "bad.example/",
            action,
            *(bound and day(bound).replace(tzinfo=UTC) for bound in bounds),
        )
        for action, *bounds in expected_intervals
    )


def test_classifies_obfuscated_malformed_and_long_urls(spark):
    entries = [
        ("p", rule, "block", day(0), None)
        for rule in ("*.bad.example", "ok.example/a/b")
    ]
    entries += [
        ("p", rule, "block", day(0), None) for rule in ("3.4", "10.0.0.1", "[::1]")
    ]
    blocked_urls = [
        " HTTPS://user:pw@WWW.Bad.Example.:8443/x?y#z",
        "http://b%61d.example",
        "bad.example:80",
        "http://bad.example\\@ok.example/",
        "http://ok.example//a/./c/../%62/d",
        "http://10.0.0.1/",
        "http://[::1]:80/",
        f"http://{'x.' * 20_000}bad.example/{'y/' * 50_000}%zz",
    ]
    unlisted_urls = [
        "http://notbad.example",
        "http://bad.example@ok.example/a/bc",
        "http://1.2.3.4",
    ]
    unlisted_urls += [
        "http://ok.example/?to=//bad.example/a/b",
        "http://bad.example.ok.example",
    ]
    expected = [(url, "blocked") for url in blocked_urls * 2] + [
        (url, "unlisted") for url in unlisted_urls
    ]
    expected += [
        (url, "invalid") for url in (None, "", "http://", "not a url", "http://a..b/")
    ]
    captures_df = make_captures_df(spark, [(url, day(1)) for url, _ in expected])
    entries_df = make_filter_entries_df(spark, entries)
    assert to_multiset(
        classify_captures(captures_df, entries_df).select("url", "verdict")
    ) == to_multiset(expected)
    unblocked_captures = [
        (url, day(1)) for url, verdict in expected if verdict != "blocked"
    ]
    assert to_multiset(drop_blocked(captures_df, entries_df)) == to_multiset(
        make_captures_df(spark, unblocked_captures)
    )


def test_normalizes_ipv4_notations_to_same_host(spark):
    equivalent_hosts = [
        "192.0.2.9",
        "3221225993",
        "0xC0000209",
        "0300.0.02.011",
        "192.521",
        "0xc0.0x.521",
    ]
    equivalent_hosts += [f"{'0' * 40}300.0.2.9"]
    other_hosts = [
        "192.0.2.09",
        "192.0.1.265",
        "7516193289",
        "192.0.2.9.0",
        "9" * 30,
        "0xc0000209.test",
    ]
    captures_df = make_captures_df(
        spark,
        [(f"http://{host}:80/a", day(1)) for host in equivalent_hosts + other_hosts],
    )
    classified_df = classify_captures(
        captures_df,
        make_filter_entries_df(spark, [("p", "0xc0.0.2.9", "block", day(0), None)]),
    )
    assert to_multiset(classified_df.select("url", "rule")) == to_multiset(
        (f"http://{host}:80/a", "192.0.2.9/" if host in equivalent_hosts else None)
        for host in equivalent_hosts + other_hosts
    )


def test_normalizes_idn_and_ipv6_hosts_in_entries_and_captures(spark):
    patterns = ["xn--bcher-kva.example", "пример.test/a", "[2001:DB8::1]", "192.0.2.9"]
    expected = {
        "http://www.BÜCHER.example/": "bücher.example/",
        "http://xn--e1afmkfd.test/a/b": "пример.test/a",
        "http://[2001:0db8:0:0::0001]:8080/": "[2001:db8:0:0:0:0:0:1]/",
        "http://[::ffff:c000:209]/": "192.0.2.9/",
        "http://bucher.example/": None,
        "http://[2001:db8::1:0]/": None,
    }
    entries_df = make_filter_entries_df(
        spark, [("p", pattern, "block", day(0), None) for pattern in patterns]
    )
    classified_df = classify_captures(
        make_captures_df(spark, [(url, day(1)) for url in expected]), entries_df
    )
    assert dict(classified_df.select("url", "rule").collect()) == expected


def test_handles_boundary_and_null_timestamps(spark):
    entries = [
        ("p", "a.example", "block", day(1), None),
        ("p", "a.example", "allow", day(2), None),
    ]
    entries_df = make_filter_entries_df(spark, entries).withColumn(
        "listed_at", to_date("listed_at")
    )
    entries_df = entries_df.drop("expires_at")
    timestamps = [
        day(1) - ONE_MICROSECOND,
        day(1),
        day(2) - ONE_MICROSECOND,
        day(2),
        None,
    ]
    classified_df = classify_captures(
        make_captures_df(spark, [("a.example", ts) for ts in timestamps]), entries_df
    )
    expected_verdicts = ["unlisted", "blocked", "blocked", "allowed", "allowed"]
    assert to_multiset(classified_df.select("fetched_at", "verdict")) == to_multiset(
        zip(timestamps, expected_verdicts)
    )


def test_handles_empty_entries_or_captures(spark):
    captures_df = make_captures_df(spark, [("a.example", day(0))])
    assert to_multiset(
        classify_captures(captures_df, make_filter_entries_df(spark, [])).select(
            "verdict"
        )
    ) == to_multiset([("unlisted",)])
    entries_df = make_filter_entries_df(
        spark, [("p", "a.example", "block", None, None)]
    )
    assert classify_captures(make_captures_df(spark, []), entries_df).collect() == []
