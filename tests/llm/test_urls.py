"""Judged web addresses against a plain search of all rules."""

import pyarrow as pa

from starloom.llm import urls

RULES = [*urls.RULES, ("block", "Ex.org", ""), ("allow", "ex.org", "/a/b"), ("block", "ex.org", "/a/b"), ("allow", "a.ex.org", "/a"), ("block", None, "/x"), ("block", "ü.de", "/ß")]
ADDRESSES = [
    None, "", "no scheme.com/en/", "http://a.com", "https://A.Com/?x=/en/", "http://example.com/en/1", "HTTP://m.example.com/en/#x",
    "http://www.example.com/en/1?a", "http://mywww.example.com/en/", "http://x.net/es/1", "http://x.net/ES/1", "http://net/fr/", "http://xnet/fr/",
    "http://casino-win.net/en/", "http://casino-win.example.com/de/", "http://a.ex.org/a/b/c", "http://ex.org", "x://ex.org//://y", "http://ü.de/ßx",
    "http:///path", "http://notacasinos.net/", "http://" + "a." * 200_000 + "com/" + "b" * 1_000_000, "http://" + "x" * 2_000_000,
]


def judge(url):
    rest = (url or "").partition("://")[2]
    host = rest.split("/")[0].split("?")[0].split("#")[0]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fit = [(len(h) + len(p), len(h), v, h.lower() + p) for v, h, p in RULES if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    if host and fit:
        return host, path, max(fit)[3], max(fit)[2]
    return host, path, None, "block" if set(host.replace("-", ".").split(".")) & set(urls.HOST_WORDS) else "allow"


def test_longest_rule_decides(spark):
    rows = [(i, u, "x", "y") for i, u in enumerate(ADDRESSES * 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = sorted(tuple(r) for r in urls.judged(pages, rules).collect())
    assert got == [(i, *judge(u)) for i, u, *_ in rows]
    assert urls.judged(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judged(pages, rules.limit(0), words=()).collect()} == {"allow"}


def test_strings_decide_where_digests_collide(spark, tmp_path, monkeypatch):
    entries = ["a", "b", "c", "d"]
    table = pa.table({"digest": pa.array([5, 7, 7, 7], pa.uint64()), "entry": pa.array(entries, pa.large_string()),
                      "path_length": [0] * 4, "blocks": pa.array([1] * 4, pa.int8())})
    with pa.OSFile(str(tmp_path / "array"), "wb") as out, pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    found = urls.DigestArray(str(tmp_path / "array")).find(urls.np.array([7, 7, 5, 6, 7], urls.np.uint64), ["d", "x", "a", "b", "b"])
    assert sorted(zip(*(x.tolist() for x in found))) == [(0, 3), (2, 0), (4, 1)]
