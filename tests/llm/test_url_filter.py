"""URL rules and link propagation against plain Python, on made-up pages of made-up hosts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tillroll.llm import url_filter

ALLOW, BLOCK = ["org/", "com/fr/"], ["bad.org/x/", "com/de/", "bad.org/x/y"]
SCHEMA = "page_id long, url string, html string, host string, path string, rule string, verdict string, id string"


def link(target):
    return f'<p>text</p><A class="x" HREF="{target}">there</a>'


def pages():
    """Made-up pages that link to each other, with relative links, odd addresses and empty rows."""
    rng = random.Random(2)
    hosts = [f"h{i}.{end}" for i in range(12) for end in ("org", "com", "net", "bad.org")]
    rows = []
    for i in range(400):
        host = rng.choice(hosts)
        html = "".join(link(rng.choice(["/own", f"//{rng.choice(hosts)}", f"https://{rng.choice(hosts).upper()}/a?b#c"]))
                       for _ in range(rng.randint(0, 2)))
        rows.append((i, f"https://{host}/{rng.choice(['de/', 'fr/', 'x/', 'x/y/', 'en/'])}{i}?q=/fr/", html))
    return rows + [(500, None, link("//h1.com")), (501, "no address", None), (502, "http://H1.COM", None),
                   (503, "ftp://com?x://y/de/", ""), rows[0]]


def expected(rows):
    def parts(url):
        if "://" not in (url or ""):
            return "", ""
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
        return rest.split("/")[0].lower(), rest[len(rest.split("/")[0]):]

    def rule(host, path):
        fit = [r for r in ALLOW + BLOCK if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        return max(fit, key=len, default=None)

    known = [(i, *parts(url)) for i, url, _ in rows]
    rules = [rule(host, path) for _, host, path in known]
    links = Counter()
    for (_, host, _), (_, _, html) in zip(known, rows, strict=True):
        for piece in (html or "").split('HREF="')[1:]:
            target = piece.split('"')[0]
            if "//" in target:
                links[host, target.split("//")[1].split("/")[0].lower()] += 1
    links = {(a, b): n for (a, b), n in links.items() if a and b and a != b}

    def spread(seeds, links):
        total, moving = Counter(seeds), dict(seeds)
        out = Counter()
        for (a, _), n in links.items():
            out[a] += n
        while sum(moving.values()) > 0.01 * sum(seeds.values()):
            after = Counter()
            for (a, b), n in links.items():
                after[b] += 0.85 * moving.get(a, 0) * n / out[a]
            total, moving = total + after, after
        return total

    size = Counter(host for _, host, _ in known)
    trust = spread(Counter(h for (_, h, _), r in zip(known, rules, strict=True) if r in ALLOW), links)
    distrust = spread(Counter(h for (_, h, _), r in zip(known, rules, strict=True) if r in BLOCK),
                      {(b, a): n for (a, b), n in links.items()})
    bad = {h for h in size if distrust[h] > trust[h] and distrust[h] >= 0.25 * size[h]}
    return [(*page, r, "allow" if r in ALLOW else "block" if r in BLOCK or page[1] in bad else "allow")
            for page, r in zip(known, rules, strict=True)]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "a", "b", "c", "d", "e") for row in rows], SCHEMA)


def test_equals_plain_python(spark):
    rows = pages()
    got = sorted(map(tuple, url_filter.judge_urls(frame(spark, rows), ALLOW, BLOCK).collect()), key=str)
    want = sorted(expected(rows), key=str)
    assert got == want
    by_links = {(r[4]) for r in want if r[3] is None}
    assert by_links == {"allow", "block"}


def test_distrust_goes_against_links_and_trust_along_them(spark):
    rows = [(1, "http://a.com/de/", ""), (2, "http://farm.net/", link("http://a.com")), (3, "http://b.org/", link("//c.net/")),
            (4, "http://c.net/", link("//a.com"))]
    verdicts = {r.host: r.verdict for r in url_filter.judge_urls(frame(spark, rows), ALLOW, BLOCK).collect()}
    assert verdicts == {"a.com": "block", "farm.net": "block", "b.org": "allow", "c.net": "allow"}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_nothing_to_judge(spark, rows):
    got = url_filter.judge_urls(frame(spark, rows) if rows else frame(spark, pages()).limit(0), ALLOW, BLOCK).collect()
    assert [tuple(r) for r in got] == [(1, "", "", None, "allow") for _ in rows]
