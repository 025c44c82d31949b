"""Tests for URL filtering rules. All URLs and rule lists are synthetic."""

import posixpath
import random
from datetime import datetime, timedelta
from itertools import product

from linkshed.llm.url_lists import (
    ACTIONS,
    apply_url_rules,
    path_segments,
    validity_intervals,
)
from tests.llm.corpus import collect_sorted


def day(offset):
    return None if offset is None else datetime(2025, 1, 1) + timedelta(days=offset)


def listing(spark, rules):
    rows = [
        (pattern, action, day(start), day(end)) for pattern, action, start, end in rules
    ]
    return spark.createDataFrame(
        rows,
        "pattern string, action string, effective_at timestamp, expires_at timestamp",
    )


def classify_captures(spark, captures, rules):
    rows = [(doc_id, url, day(time)) for doc_id, (url, time) in enumerate(captures)]
    captures_df = spark.createDataFrame(
        rows, "doc_id int, url string, fetched_at timestamp"
    )
    return collect_sorted(apply_url_rules(captures_df, listing(spark, rules)))


def test_validity_intervals_do_not_overlap(spark):
    rules = [
        ("A.test", "block", None, None),
        ("a.test", "remove", 5, None),
        ("a.test/", "allow", 8, 30),
    ]
    rules += [
        ("a.test", "block", 8, 9),
        ("a.test", "block", 8, 10),
        ("a.test", "allow", 20, None),
    ]
    rules += [
        (None, "block", 1, 2),
        ("b.test", None, 1, 2),
        ("b.test", "frown", 1, 2),
        ("c.test", "block", 3, 2),
    ]
    assert {
        tuple(row)
        for row in validity_intervals(listing(spark, rules + rules)).collect()
    } == {
        ("a.test", "block", None, day(5)),
        ("a.test", "block", day(8), day(10)),
        ("a.test", "allow", day(20), None),
    }


def test_patterns_match_whole_labels_and_segments_of_normalised_urls(spark):
    rules = [
        ("bad.test", "block", 0, None),
        ("ok.bad.test", "allow", 0, 5),
        ("shop.test/ads", "block", 0, None),
    ]
    blocked = [
        "HTTP://me@WWW.Bad.Test.:80/x",
        "bad.test",
        "//shop.test//a/../%61ds/1?q",
        "shop.test/ads" + "/x" * 3000,
    ]
    allowed = [
        "https://notbad.test",
        "http://bad.test@fine.test",
        "http://ok.bad.test/",
        "http://shop.test/adsl",
    ]
    allowed += [
        "http://shop.test/?/ads",
        "http://bad.test.fine.test/%zz",
        None,
        "",
        "://",
        "http://[::1]:80/",
    ]
    captures = [(url, 1) for url in blocked + allowed] + [
        ("ok.bad.test", None),
        ("bad.test", -1),
    ]
    kept_flags = [row.kept for row in classify_captures(spark, captures, rules)]
    assert kept_flags == [False] * len(blocked) + [True] * len(allowed) + [False, True]
    assert all(row.kept for row in classify_captures(spark, captures, []))


def test_dot_segment_resolution_matches_posix_normpath(spark):
    paths = [
        "/".join(parts).format(*"abcdef")
        for parts in product(["{}", "..", ".", ""], repeat=6)
    ]
    urls_df = spark.createDataFrame(
        enumerate(f"http://a.test/{path}" for path in paths), "doc_id int, url string"
    )
    actual = [
        "/" + "/".join(row.path)
        for row in collect_sorted(urls_df.withColumn("path", path_segments("url")))
    ]
    assert actual == [posixpath.normpath("/" + path.lstrip("/")) for path in paths]


def test_deeply_nested_urls_and_patterns_match_without_truncation(spark):
    path = "a.test" + "/x" * 100_000
    host = "x." * 100_000 + "test"
    rules = [
        (path, "block", 0, None),
        (host, "block", 0, None),
        ("a.test/ads", "block", 0, None),
    ]
    blocked = [f"{path}/y", f"www.{host}", path + "/.." * 100_000 + "/ads"]
    allowed = [f"{path}/..", host[2:]]
    kept_flags = [
        row.kept
        for row in classify_captures(
            spark, [(url, 1) for url in blocked + allowed], rules
        )
    ]
    assert kept_flags == [False] * len(blocked) + [True] * len(allowed)


def test_applied_rules_match_changelog_replay(spark, tiny_groups):
    rng = random.Random(2)
    patterns = ["a.test", "a.test/x", "m.a.test", "m.a.test/x/y", "b.test"]
    times = [None, -4000, 1 / 86_400, 0.5, 9000, *range(60)]
    rules = [
        (rng.choice(patterns), rng.choice(ACTIONS), *rng.choices(times, k=2))
        for _ in range(120)
    ]
    patterns_by_url = {
        "m.a.test/x/y": patterns[3::-1],
        "a.test/x/y": patterns[1::-1],
        "b.test/": ["b.test"],
        "c.test": [],
    }
    captures = [(url, time) for url in patterns_by_url for time in times[1:]] * 2

    def replay_changelog(url, time):
        for pattern in patterns_by_url[url]:
            changelog = [
                (
                    -1e9 if start is None else start,
                    ACTIONS.index(action),
                    1e9 if end is None else end,
                )
                for rule_pattern, action, start, end in rules
                if rule_pattern == pattern and (start is None or start <= time)
            ]
            _, action, end = max(changelog, default=(0, 0, 0))
            if action and time < end:
                return pattern, ACTIONS[action]
        return None, None

    assert [
        (row.pattern, row.action) for row in classify_captures(spark, captures, rules)
    ] == [replay_changelog(*c) for c in captures]
