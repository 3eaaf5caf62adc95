import re

import numpy as np

from topicmill.llm.url_filter import RULES, DigestFile, admitted, unwanted_hosts

URLS = [None, "", "no scheme", "http://", "HTTPS://Sub.Example.ORG/es/x?q#f", "http://example.org/en/12", "http://example.org/en/2",
        "http://notexample.org/es/", "http://shop.fr.com/fr/a", "http://x.com/de/?a=http://y.org/", "ftp://a.net#x/y", "http://a.net/?x",
        "http://b.a.net/p/q", "http://org/", "http://org", "http://É.NET/Ü/é", "x://h?a/b", "http://c.net/p\n/q?z", "http://" + "d." * 300 + "net/"]
BLOCKED = ["a.net", "c.net/p\n/q", "h", "unused.example", "d.net"]


def plain_verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fitting = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    rule = max(fitting, key=len, default=None)
    parents = {host[i + 1:] for i, c in enumerate(host) if c == "."} | {host, host + path} if host else set()
    return host, path, rule, RULES[rule] if rule else "block" if parents & set(BLOCKED) else "allow"


def test_verdicts_equal_their_definition(spark, odd_dir):
    urls = URLS + [r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("url").collect()] + URLS[:6]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'clash' as host", "1 as id")
    blocked = spark.createDataFrame([(b,) for b in BLOCKED + [None, "a.net"]], "address string")
    got = {r.id: tuple(r)[1:] for r in admitted(pages, blocked).collect()}
    assert got == {i: plain_verdict(url) for i, url in enumerate(urls)}
    assert admitted(pages.limit(0), blocked).collect() == []
    assert {r.verdict for r in admitted(pages.limit(3), blocked.limit(0)).collect()} == {"allow"}


def test_equal_hashes_are_told_apart_by_their_strings(tmp_path):
    digests = DigestFile(str(tmp_path))
    digests.append(np.array([-5, 7]), [b"a", b"bb"])
    digests.append(np.array([7, 7, 9]), [b"", b"cc", b"d"])
    digests.open()
    keys = np.array([7, 7, 7, 9, -5, 10, -9])
    assert digests.holds(keys, [b"cc", b"bb", b"x", b"d", b"b", b"d", b"a"]).tolist() == [True, True, False, True, False, False, False]


def test_hosts_are_listed_for_their_names_and_not_for_changing_pages(spark):
    good = ["http://a.net/index.php?id=1", "http://a.net/index.php?id=2", "http://free.net/", "http://adult-education.net/",
            "http://sussex.net/", "http://specialists.net/", "http://alphabet.net/casino", None, ""]
    bad = ["http://m.casino-win.net/x", "http://onlinecasino.net/", "http://FREE-bets.net/?id=1", "https://cheap-pills.net/a", "http://ads-track.net",
           "http://adult-x.net/", "http://bet365.net/"]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(good + bad)], "page_id long, url string, html string")
    verdicts = {r.id: r.verdict for r in admitted(pages, unwanted_hosts(pages)).collect()}
    assert [verdicts[i] for i in range(len(verdicts))] == ["allow"] * len(good) + ["block"] * len(bad)
