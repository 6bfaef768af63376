"""The URL filter: addresses taken apart, rules, and names in an invented set of hosts."""

from __future__ import annotations

import random
import re

import pytest

from opsframe.llm import urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
ADDRESSES = [
    None, "", "no address", "://", "http://", "HTTP://WWW.Example.NET/en/x", "https://example.net/EN/", "https://myexample.net/en/", "http://a.net",
    "http://a.net?x=/b", "http://a.b.example.com/de/x?y#z", "http://example.com/de", "http://org/fr/1", "http://x.org/fr/a?b=http://c.net/d",
    "http://ÀÉ.org/fr/é\n/x", "x://a://b/c", "http://net/", "//a.net/b", "http://a.net#/en/", "http://user@example.net:80/en/", "\nhttp://a.org/fr/",
]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fitting = [(len(h + p), h + p, verdict) for verdict, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_parts_and_rules(spark):
    rows = [(id, url, "<p>text", "x") for id, url in enumerate(ADDRESSES)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    found = {row.page_id: row for row in urls.judge_urls(frame, RULES, urls.fit_urls(frame)).collect()}
    assert len(found) == len(rows)
    for id, url, *_ in rows:
        host, path, rule, verdict = plain(url)
        assert (found[id].host, found[id].path, found[id].rule, found[id].verdict) == (host, path, rule, verdict or "allow"), url
    assert urls.judge_urls(frame.limit(0), RULES, urls.fit_urls(frame.limit(0))).count() == 0


def test_names_are_split_into_the_likeliest_words():
    split = urls.Segmenter(["the", "bet", "alpha", "alphabet", "free", "s"], [9000, 50, 40, 5, 60, 1]).split
    assert [split(name) for name in ("alphabet", "freebet", "freealpha", "zzfreezz", "", "qq")] == [
        ["alphabet"], ["free", "bet"], ["free", "alpha"], ["zz", "free", "zz"], [], ["qq"],
    ]


def test_held_out_hosts_are_judged_by_words_learned_from_others(spark):
    pick = random.Random(6)
    listed, lures = ["casino", "bets", "pills"], ["lucky", "bonus", "cheap", "jackpotty", "spins", "instant"]
    plain_words = ["garden", "river", "school", "museum", "weather", "library", "kitchen", "alphabet", "village", "bicycle"]
    text = "<p>" + " ".join(lures + plain_words) + "</p>"
    host = lambda words: "".join(pick.sample(words, 2))
    seen = [f"http://{pick.choice(lures)}{pick.choice(listed)}.example/{pick.choice(lures)}" for _ in range(150)]
    seen += [f"http://{host(plain_words)}.example/{pick.choice(plain_words)}" for _ in range(600)]
    # None of these holds a listed word.
    bad = [f"http://{host(lures)}.example/x" for _ in range(100)]
    good = [f"http://{host(plain_words)}.example/x" for _ in range(100)]
    frame = lambda rows: spark.createDataFrame([(id, url, text) for id, url in enumerate(rows)], "page_id long, url string, html string")
    model = urls.fit_urls(frame(seen))
    verdicts = {row.page_id: row.verdict for row in urls.judge_urls(frame(bad + good), [], model).collect()}
    right = sum(verdicts[id] == ("block" if id < 100 else "allow") for id in range(200))
    assert right >= 190


@pytest.mark.parametrize("address", [None, "http://a.example/b"])
def test_without_examples_all_are_allowed(spark, address):
    frame = spark.createDataFrame([(1, address, None)] * 2, "page_id long, url string, html string")
    assert [(row.verdict, row.score) for row in urls.judge_urls(frame, [], urls.fit_urls(frame)).collect()] == [("allow", None)] * 2
