"""The text operators against brute force, on small tables of made-up text with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from tillroll.llm import (
    byte_bpe, decontaminate, jaccard_join, language_id, licenses, line_dedup, pii, quality_rules, substring_dedup, warc,
)

SCHEMA = "doc_id long, text string, source string, lang string, n_words string, kept string, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, words, size):
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",\n"]) for _ in range(size))


def texts():
    """Made-up documents: near and exact copies, a shared passage, repeats, blanks and a long text."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(1, 7))) for _ in range(3000)]
    docs = [prose(rng, words, rng.randint(1, 150)) for _ in range(60)]
    base = prose(rng, words, 120).split(" ")
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        docs.append(" ".join(copy))
    passage = prose(rng, words, 55)
    docs += [f"{prose(rng, words, 30)} {passage} {prose(rng, words, 30)}" for _ in range(8)]
    docs += [docs[3]] * 4 + ["", " \n\t", None, "one", "One two three", "one two  THREE", "a b " * 40, "x" * 5000]
    docs += [prose(rng, words, 9000), "# 5 | <b>\n# 5 | <b>\n\n"]
    return dict(enumerate(docs))


@pytest.fixture(scope="module")
def corpus(spark):
    docs = texts()
    return docs, spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, None, "x", "y", "z")
                                        for i, t in docs.items()], SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall(text or "")


def test_quality_measures(spark, corpus):
    docs, df = corpus
    for row in quality_rules.quality_rules(df).collect():
        text, words = docs[row.doc_id] or "", words_of(docs[row.doc_id])
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
        assert tuple(row)[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                   len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.quality_rules(empty(spark)).count() == 0


def test_frequent_lines_deplete_documents(spark):
    line = "this line is printed on each and every page of the site"
    own = "word{0}a word{0}b word{0}c word{0}d word{0}e word{0}f word{0}g word{0}h word{0}i word{0}j word{0}k word{0}l"
    rows = [(i, f"{line}\nmore {i}", "site") for i in range(8)] + [(9, f"{line}\n{own.format(1)}", "site")]
    rows += [(20 + i, own.format(2), "site") for i in range(8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.quality_rules(df, max_host_documents=5).collect() if r.kept}
    assert kept == {9, *range(20, 28)}


def test_frequent_lines_are_judged_by_their_share_of_a_host(spark):
    rng = random.Random(4)

    def words(count):  # made-up text
        return [" ".join(rng.choices("abcdefgh", k=6)).replace(" ", "") for _ in range(count)]

    menu, page = " ".join(words(20)), words(60)
    for size in (50, 400):
        rows = [(i, f"{menu}\n{' '.join(words(12))}" if i < size // 5 else " ".join(words(30))) for i in range(size)]
        copies = [(1000 + i, "\n".join([" ".join(page[:50]), *page[50:], f"new{i}"])) for i in range(size // 4)]
        df = spark.createDataFrame([(*row, "site") for row in rows + copies], "doc_id long, text string, source string")
        kept = {r.doc_id for r in quality_rules.quality_rules(df).collect() if r.kept}
        assert kept == {*range(size // 5, size), *(i for i, _ in copies)}


def test_repeated_passages(spark, corpus):
    docs, df = corpus
    seen, expected = set(), {}
    for i, text in docs.items():
        words, gone = words_of(text), set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone.update(range(j, j + 20))
            seen.add(window)
        expected[i] = len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeated_passages(df).collect()}
    assert got == expected
    assert substring_dedup.remove_repeated_passages(empty(spark)).count() == 0


def test_jaccard_groups(spark, corpus):
    docs, df = corpus
    sets = {}
    for i, text in docs.items():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_groups(df).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard_join.jaccard_groups(empty(spark)).count() == 0


def test_large_groups_of_short_texts_are_compared_in_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join([*words[:i], f"new{i}", *words[i + 1:]])) for i in range(40)]  # each has a word of its own
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(jaccard_join.jaccard_groups(df).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 7)
    assert sorted(jaccard_join.jaccard_groups(df).collect()) == whole
    assert len({r.component_id for r in whole}) < len(rows)


def test_benchmark_leaks(spark, corpus):
    docs, df = corpus
    items = [(1, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(docs[70].split()[20:60]))), (2, "not in any of these documents at all"), (3, None),
             (4, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    part = " ".join(words_of(docs[70])[20:60])
    exact = {i for i, t in docs.items() if part in " ".join(words_of(t))}
    for block_chars in (16_000_000, 100):
        found = decontaminate.benchmark_leaks(df, benchmark, block_chars=block_chars).collect()
        assert exact <= {r.doc_id for r in found} <= set(range(60, 85))
        assert {r.item_id for r in found} == {1}
    assert decontaminate.benchmark_leaks(df, benchmark.limit(0)).count() == 0


def closest_window(text, item):
    """The highest similarity of an item-sized window of the text, by plain counting."""
    def shingles(text):
        words = text.lower().split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    own, wanted = shingles(text), Counter(shingles(item))
    if not set(own) & set(wanted):
        return 0.0
    size, best = wanted.total(), 0.0
    for start in range(max(1, len(own) - size + 1)):
        window = Counter(own[start:start + size])
        best = max(best, (window & wanted).total() / (window | wanted).total())
    return best


def test_altered_benchmark_items_equal_brute_force(spark):
    rng = random.Random(11)
    items = {i: " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(6, 60))) for i in range(400)}  # made up
    items |= {400 + i: " ".join(items[i].split()[:-1] + ["other"]) for i in range(50)} | {450: "la " * 40}
    texts = {}
    for i, item in items.items():
        words = item.split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        around = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([0, 5, 40]))]
        texts[i] = " ".join(around + words[rng.randrange(3):] + around)
    expected = {}
    for doc, text in texts.items():
        for i, item in items.items():
            if (similarity := closest_window(text, item)) >= 0.75:
                expected[doc, i] = round(similarity, 9)
    found = decontaminate.benchmark_leaks(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    assert 0.75 in expected.values() or min(expected.values()) < 0.77


def test_tokens_round_trip(spark, corpus):
    tiktoken = pytest.importorskip("tiktoken")
    docs, df = corpus
    path = vocabulary("byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=byte_bpe.ByteBPE(path).ranks, special_tokens={})
    for row in byte_bpe.decode_tokens(byte_bpe.encode_texts(df, path), path).collect():
        text = docs[row.doc_id] or ""
        assert row.tokens == known.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    rng = random.Random(1)
    odd = ["".join(rng.choice("aAst'remvld  \n\t 01!.é中　\x85\xa0😀ß²") for _ in range(30)) for _ in range(2000)]
    ids, count = byte_bpe.ByteBPE(path).encode(odd)
    assert ids.tolist() == [i for t in odd for i in known.encode_ordinary(t)] and len(count) == len(odd)


def test_slices_are_remembered_within_a_limit():
    rng, cache = random.Random(4), byte_bpe.SliceCache(lambda piece: tuple(piece), 1 << 20)
    for _ in range(50):
        slices = [str(rng.random()) for _ in range(500)] + ["again", "y" * 5000]
        cache.fetch(slices)
        assert all(cache[text] == tuple(text.encode()) for text in slices)
        assert len(cache) + len(cache.old) < (1 << 20) / 200 and len(cache.long) == 1


def test_languages(spark):
    samples = {"aa": ["lorema", "ipsuma", "dolora", "sita"], "oo": ["feugo", "tempo", "largo", "nullo"]}  # made up
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(samples[lang], k=12)), lang) for i in range(60) for lang in samples]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(df, vocabulary("piece_bpe_32k.model"))
    asked = spark.createDataFrame([(1, "Sita dolora!"), (2, "LARGO tempo"), (3, None), (4, "12 .."), (4, "12 .."),
                                   (None, "x" * 3000)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, model).collect()}
    assert {k: v for k, v in got.items() if k} == {1: "aa", 2: "oo", 3: "und", 4: "und"}
    untaught = language_id.train_language_model(df.limit(0), vocabulary("piece_bpe_32k.model"))
    assert {r.lang_pred for r in language_id.identify_languages(asked, untaught).collect()} == {"und"}


def test_a_language_is_sampled_at_any_size():
    for documents in (1, 400, 10**9, 10**14, 10**18):
        expected = documents * language_id.sample_limit(documents, 500) / language_id.HASH_SLOTS
        assert min(documents, 499) <= expected <= max(500, documents / language_id.HASH_SLOTS)


def test_site_lines(spark):
    rows = [(i, f"menu \nown {i}\n\nend", "a", "x") for i in range(10)] + [(10, None, None, "x"), (11, "menu\n", "b", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    got = line_dedup.drop_boilerplate_lines(df)
    assert got.columns == df.columns
    assert {r.doc_id: r.text for r in got.collect()} == {**{i: f"own {i}\n" for i in range(10)}, 10: None, 11: "menu\n"}


def test_copies_keep_their_text_on_a_site(spark):
    rng = random.Random(2)

    def lines(count):  # made-up text
        return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(count)]

    exact, near = "\n".join(lines(8)), lines(12)
    rows = [(i, "\n".join(["menu", *lines(4)])) for i in range(60)] + [(100 + i, exact) for i in range(30)]
    for i in range(12):
        copy = [*near[:i], near[i].rsplit(" ", 1)[0] + f" new{i}", *near[i + 1:]]
        rows.append((200 + i, "\n".join(["menu", *copy])))
    df = spark.createDataFrame([(i, text, "a") for i, text in rows], "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate_lines(df).collect()}
    without_menu = {i: text.removeprefix("menu\n") for i, text in rows}
    assert {i: got[i] for i in got if i < 200} == {i: without_menu[i] for i in got if i < 200}
    assert sum(got[i] == without_menu[i] for i in range(200, 212)) == 1


def test_personal_data(spark):
    # All addresses and numbers here are made up.
    rows = [(1, "é mail a.b@c.example.org, 10.0.0.255 or 10.0.0.256; card 4111-1111 1111 1111"), (2, None), (3, ""),
            (4, "+1 (614) 555-8001 4111 1111 1111 1112"), (5, "1" * 3000 + "a" * 3000)]
    rows += [(10 + i, f"write to contact: user{i}@mail.example.org now") for i in range(12)]
    rows += [(30, "write to contact: user_at_home_2024 now")]
    got = {r.doc_id: r for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].spans == "email:7:24,ip:26:36,card:57:76"
    assert (got[2].spans, got[3].spans, got[5].spans) == ("", "", "")
    assert got[4].spans == ""  # both runs of digits are too long as a whole
    assert got[30].base_spans == "" and got[30].spans == "email:18:35"


def test_long_addresses_and_bracketed_dates(spark):
    # All addresses and dates here are made up.
    rows = [(i, f"so said Ann (ann{i}@mail.example.org)") for i in range(8)] + [(8, "so said Bob (2024-05-31)")]
    rows.append((9, "me@" + "a." * 50_000 + "org"))
    got = {r.doc_id: r.spans for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[8] == "" and got[9] == "email:0:100006" and all(got[i].startswith("email:13:") for i in range(8))


def test_personal_data_is_learned_from_what_was_found(spark):
    # All addresses and names here are made up.
    texts = [f"contact: user{i}@mail.example.org" for i in range(130)]
    texts += [f"{word} first_{2000 + i}" for i in range(30) for word in ("contact:", "handle:")]
    texts += [f"{word} second_{3000 + i}" for i in range(6) for word in ("handle:", "alias:")] + ["alias: third_4000"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [texts[r.doc_id] for r in pii.personal_data(df).collect() if not r.spans.startswith("email:")] == []


def test_words_common_in_other_texts_give_nothing_away(spark):
    # All addresses and names here are made up.
    texts = ["ask about part_2024"] + [f"ask about user{i}@mail.example.org" for i in range(9)]
    texts += ["ask about the weather"] * 20
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in pii.personal_data(df).collect() if r.spans} == {*range(1, 10)}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_fixed_formats_of_personal_data(spark):
    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+",
         lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    rng = random.Random(5)
    # Made-up strings of the characters that the formats consist of, and of pieces of them.
    pieces = ["1.2.3.4", "a@b.c", "4111 1111-1111 1111", "+1 (614) 555-8001", "255.", "@", "é", "😀", "\n", "\ue000"]
    docs = ["".join(rng.choice("0019..@-+ ()a_%") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    docs += ["".join(rng.choice([*pieces, *"01.@-+ a_"]) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    expected = {}
    for i, text in enumerate(docs):
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(formats)
                 for m in re.finditer(pattern, text) if valid(m[0])]
        expected[i] = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r.doc_id: r.base_spans for r in pii.personal_data(df).select("doc_id", "base_spans").collect()}
    wrong = [(docs[i], expected[i], got[i]) for i in expected if got[i] != expected[i]]
    assert not wrong, wrong[:5]


def test_licenses(spark):
    rows = [(1, "Text before. Licensed under the Apache License, Version 2.0. After"), (2, None), (3, "the license"),
            (4, "Released under\nthe MIT License"), (4, "Released under\nthe MIT License")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "Apache-2.0"), (4, "MIT"), (4, "MIT")]


def test_license_versions_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
           "published by the Free Software Foundation; either version {} of the License, or any later version.")
    texts = {
        "GPL-2.0": ["licensed under the GNU General Public License, version 2", gnu.format("General Public License", 2)],
        "GPL-3.0": ["It is licensed under the GNU General Public License, version 3.", gnu.format("General Public License", 3)],
        "LGPL-2.1": [gnu.format("Lesser General Public License", "2.1")],
        "AGPL-3.0": [gnu.format("Affero General Public License", 3)],
        "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)"],
        "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
        None: ["licensed under the GNU General Public License, version 9", "free software license", "x " * 100_000]}
    rows = [(i, text, name) for i, (name, text) in enumerate((n, t) for n, many in texts.items() for t in many)]
    df = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = sorted((r.doc_id, r.license) for r in licenses.license_notices(df).collect())
    assert found == [(i, name) for i, _, name in rows if name]
    assert licenses.license_notices(df.limit(0)).count() == 0
    many = spark.range(licenses.MAX_NOTICES + 1).selectExpr("'A' license", "concat('notice ', id) notice", "'' phrases")
    with pytest.raises(ValueError, match="more than"):
        licenses.license_notices(df, many)


def test_archives(spark, scratch):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a.example/ x", page), (2, None, page), (3, "u", None), (4, "u", "short"), (5, "u", "short"),
            (6, "u", "z" * 200_000), (7, "u", page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), scratch)
    got = {r.page_id: r for r in warc.read_archives(spark, scratch).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        row = got[page_id]
        assert (row.error, row.payload_bytes, row.payload_digest) == (None, len(data), hashlib.sha1(data).hexdigest())
        assert row.refers_to == (7 if page_id in (1, 2) else None)
        assert row.payload is None if page_id in (1, 2) else bytes(row.payload) == data
