"""Phrase mining, ranked term search and URL rules against SQL over whole tables and brute force over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.llm import phrases, queries, term_search, url_rules
from tests.compare import assert_same_rows

JOBS = {
    "collocations": (queries.document_collocations, phrases.COLLOCATIONS_SQL),
    "search": (queries.documents_for_items, term_search.RANKED_DOCUMENTS_SQL),
    "urls": (queries.page_verdicts, url_rules.URL_VERDICTS_SQL),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, odd_dir, job):
    run, sql = JOBS[job]
    assert_same_rows(run(spark, odd_dir), sql, odd_dir)


def brute_collocations(rows, longest, least):
    """All phrases that stay, as (lang, phrase, a, l, r, score)."""
    f = {}
    for lang, text in rows:
        counts = f.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            w = re.findall(r"[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts.update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = set()
    for lang, counts in f.items():
        usual = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        for p, a in usual.items():
            if any(len(q) > len(p) and 2 * b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in usual.items()):
                continue
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, " ".join(p), a, counts[p[:k]], counts[p[k:]], score))
    return out


@pytest.mark.parametrize("longest", [3, 4])
@pytest.mark.parametrize("numbers", [6, 5000])  # few words have numbers, or all of them
def test_collocations_equal_brute_force(spark, monkeypatch, longest, numbers):
    monkeypatch.setattr(phrases, "CHUNK", 700)
    draw = random.Random(5)
    words = ["The", "éa", "Éa", "b\u00a0b", "x\x00", "river", "Mill", "bank", "old", "new", "-", "\U0001f600"]
    rows = [(draw.choice(["en", "de", None]), "".join(
        draw.choice(words[:draw.randint(2, 12)]) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n"])
        for _ in range(draw.randint(0, 90)))) for _ in range(160)]
    rows += [("en", None), ("en", ""), ("fr", "..."), rows[0], rows[0], ("und", "old river bank " * 40)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, word string").repartition(3)
    found = phrases.find_collocations(docs, longest=longest, numbers=numbers, bits=1 << 10).collect()
    wanted = brute_collocations(rows, longest, 10)
    assert {(r.lang, r.phrase, r.a, r.l, r.r, r.score) for r in found} == wanted and len(found) == len(wanted) > 50
    for lang in {r.lang for r in found}:
        mine = sorted((r for r in found if r.lang == lang), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert mine == sorted(mine, key=lambda r: (-r.score, -r.a, r.phrase.encode()))


def test_dense_tiles_count_like_sorted_ones():
    import numpy as np

    draw = np.random.default_rng(2)
    left, right = (draw.zipf(1.3, 20_000) % 60, draw.zipf(1.3, 20_000) % 90)
    codes = left << 32 | right
    for side in (4, 8, 64):
        found, counts = phrases.count_in_tiles(codes, side, 64)
        assert dict(zip(found.tolist(), counts.tolist(), strict=True)) == Counter(codes.tolist())


def test_identifiers_agree_inside_and_outside_tasks(spark):
    for lang, word in (("en", "word"), ("und", "é" * 40), ("", "a")):
        got = spark.range(1).select(phrases.identifier(F.lit(lang), F.lit(word.encode()))).first()[0]
        assert got == phrases.identifier_of(lang)(word.encode())


def test_words_with_the_same_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(phrases, "identifier", lambda lang, word: F.length(word) + F.lit(phrases.UNNUMBERED))
    words = spark.createDataFrame([("en", b"aa", 50), ("en", b"bb", 20), ("en", b"ccc", 30), ("en", b"d", 3)],
                                  "lang string, word binary, n long")
    ids = {bytes(r.word): r.id for r in phrases.number_words(words, 10, 1).collect()}
    assert ids == {b"aa": 0, b"bb": 1, b"ccc": phrases.UNNUMBERED + 3}


def test_items_in_several_blocks_rank_alike(spark):
    draw = random.Random(9)
    words = ["river", "Mill", "old", "é1", "x9", "bank", "the", "the", "the"]
    docs = [(i, draw.choice([" ", "-", "."]).join(draw.choices(words, k=draw.randint(0, 40)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (7, "river river"), (1003, "rivers upriver river_bank")]
    items = [(i, " ".join(draw.sample(words, 3))) for i in range(12)] + [(50, None), (51, "unseen"), (52, "--"), (None, "river")]
    frames = [spark.createDataFrame([(*r, "clash") for r in rows], f"{key} long, text string, score string").repartition(3)
              for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    at_once = term_search.rank_documents(*frames, k=7).collect()
    assert sorted(at_once) == sorted(term_search.rank_documents(*frames, k=7, block_terms=20).collect())
    assert {r.item_id for r in at_once} == set(range(12)) and max(r["rank"] for r in at_once) == 7
    held = {r.doc_id for r in term_search.rank_documents(
        frames[0], spark.createDataFrame([(1, "river")], "item_id long, text string"), k=1000).collect()}
    assert held == {i for i, t in docs if re.search(r"(?<![a-z0-9é])river(?![a-z0-9é])", t or "")}


def test_nested_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("example.com", "/en/private", "keep out"), ("b.a.example.com", "", "deep"), (None, "/", "block")]
    hosts = ["com", "example.com", "www.example.com", "m.www.example.com", "wwwexample.com", "a.example.com", "b.a.example.com",
             "c.b.a.example.com", "example.com.", "example.community", "EXAMPLE.com", "é.example.com", "example.com:80", ""]
    paths = ["", "/", "/en/", "/en/private/1?x=/", "/en", "/EN/", "#/en/", "?/en/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.com/en/", "a://b://c/en/", "x://y\n.com/en/"]
    urls += ["https://www.example.com/en/"] * 300  # one host holds most rows
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, key string")

    def judged(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fitting = [(len(h), len(p), h + p, v) for h, p, v in rules
                   if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))

    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: judged(u) for i, u in enumerate(urls)} and len(got) == len(urls)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "old river")], "item_id long, text string")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert phrases.find_collocations(docs).isEmpty()
    assert term_search.rank_documents(docs, items).isEmpty() and term_search.rank_documents(
        spark.createDataFrame([(1, "river")], "doc_id long, text string"), items.limit(0)).isEmpty()
    assert url_rules.judge_urls(pages.limit(0), url_rules.standard_rules(spark)).isEmpty()
    assert url_rules.judge_urls(pages, url_rules.standard_rules(spark).limit(0)).first().verdict == "allow"
