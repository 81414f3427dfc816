"""Each corpus operator on small rows made up here, against a brute-force version or an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlake.llm import (
    byte_bpe,
    chat_trees,
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    sharding,
    toxicity,
    vector_graph,
)
from martlake.llm.page_text import main_text

DOCS = "doc_id long, text string, lang string, source string, recipe string"
ENGLISH = "the river runs past old mills and the people who live there like to walk along its banks".split()
GERMAN = "der Fluss fließt an alten Mühlen vorbei und die Leute gehen dort gern am Ufer spazieren".split()
FRENCH = "la rivière coule devant les vieux moulins et les gens aiment marcher le long de ses rives".split()


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with nulls, empties, copies that differ in white space, near copies, long and repeated rows."""
    draw = random.Random(3)
    rows = []
    for i in range(120):
        lang, words = draw.choice([("en", ENGLISH), ("de", GERMAN), ("fr", FRENCH)])
        rows.append((i, " ".join(draw.choices(words, k=draw.randint(1, 90))), lang, f"s{i % 3}", "clash"))
    long = " ".join(draw.choices(ENGLISH + GERMAN, k=6000))
    rows += [(200, long, "en", None, None), (201, long.replace(" ", "\n\t"), None, "s1", None),
             (202, long.replace("mills", "mill", 9), "en", "s1", None), (203, None, None, None, None), (204, "", "en", "s0", ""),
             (205, "...  !!\n", "de", "s0", ""), (206, "x <|endoftext|>  y\r\n z \U0001f600 é", "en", "s0", "")]
    return spark.createDataFrame([*rows, rows[5], rows[-4]], DOCS)


def test_exact_copies(documents):
    rows = documents.collect()
    groups: dict[str, list[int]] = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    wanted = sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                    for text, ids in groups.items() for i in ids)

    def weak(chunk):  # one of 256 digests, so that chunks clash
        return F.substring(F.unhex(F.sha2(chunk, 256)), 1, 1)

    for digest in (exact_duplicates.digest_of, weak):
        assert sorted(map(tuple, exact_duplicates.find_copies(documents, digest).collect())) == wanted
    assert exact_duplicates.find_copies(documents.limit(0)).isEmpty()


def test_near_duplicates_equal_brute_force(documents):
    sets = {}
    for r in documents.collect():
        w = re.findall(r"\w+", (r.text or "").lower())
        sets[r.doc_id] = {" ".join(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(documents).collect()
    assert len(found) == documents.count() and {r.doc_id: r.class_id for r in found} == root
    assert near_duplicates.near_duplicates(documents.limit(0)).isEmpty()


def test_links_count_every_similar_document_of_a_class(spark, monkeypatch):
    draw = random.Random(8)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    texts = []
    for i in range(90):  # made-up near copies, each with one or two other words
        words = list(base)
        for place in draw.sample(range(150), 1 + i % 2):
            words[place] = f"new{i}"
        texts.append(" ".join(words))
    sets = [{t.split()[k] + "|" + "|".join(t.split()[k + 1:k + 5]) for k in range(146)} for t in texts]
    wanted = [sum(len(x & y) >= 0.8 * len(x | y) for y in sets) - 1 for x in sets]
    assert min(wanted) > 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (near_duplicates.BLOCK, 50):  # the whole class at once, and in parts
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        assert [r.links for r in near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()] == wanted


def test_texts_with_the_same_words_are_linked(spark):
    words = [f"w{i}" for i in range(80)]
    text, near, alone = " ".join(words), " ".join([*words[:-1], "other"]), "five words and no more"
    texts = [text, text.upper(), text + " |", text, near, near + "!", alone, alone + "?", "far from all of these", "?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.links for r in found] == [4, 4, 4, 4, 4, 4, 1, 1, 0, 0]
    assert [r.class_id for r in found] == [0, 0, 0, 0, 0, 0, 6, 6, 8, 9]


def test_shards_have_equal_bytes_and_gapless_slots(spark, documents):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.lit("hot").alias("source"), F.lit(None).cast("string").alias("lang"))
    rows = sharding.shard_documents(many, 7).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(7)]
    assert len(rows) == 3000 and max(sizes) - min(sizes) <= 300
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.shard_documents(documents).count() == documents.count()
    assert sharding.shard_documents(documents.limit(0)).isEmpty()


def test_byte_level_tokens_round_trip(documents):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    bpe = byte_bpe.ByteBpe(documents.sparkSession, path)
    rows = documents.select("text", bpe.encode(F.col("text")).alias("ids")).select(
        "*", bpe.decode(F.col("ids")).cast("string").alias("back"), bpe.offsets(F.col("ids")).alias("starts")).collect()
    for r in rows:
        ids = peer.encode_ordinary(r.text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.back == (r.text or "")
        assert r.starts == peer.decode_with_offsets(ids)[1]


def test_packing_loses_no_token_and_pads_one_window_per_task(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    peer = Tokenizer.from_file(path)
    docs = documents.dropDuplicates(["doc_id"]).coalesce(1)
    pieces = sorted(packing.pack_documents(docs, path, size=64).collect(), key=lambda r: (r.doc_id, r.start))
    for r in docs.collect():
        own = [p for p in pieces if p.doc_id == r.doc_id]
        ids = [*peer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids and own[0].doc_tokens == len(ids)
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sum(n != 64 for n in filled.values()) <= 1


def test_languages_of_held_out_texts(documents):
    found = language.identify_languages(documents).join(documents.select("doc_id", "lang", "text"), "doc_id").collect()
    tested = [r for r in found if r.held_out and r.lang and len(r.text or "") > 40]
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.9 * len(tested) > 0
    assert {r.lang_pred for r in found if r.doc_id in (203, 204, 205)} == {"und"}
    assert language.identify_languages(documents.limit(0)).isEmpty()


def test_every_language_is_learnt_from_a_bounded_sample(spark):
    rows = [(i, f"w{chr(97 + i % 26)}{chr(97 + i % 26)}x " * (1 + i % 7), f"l{i % 26:02}") for i in range(390)]
    rows += [(7, "again the same key " * i, "l07") for i in range(50)]  # one key repeated
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=60)
    assert sorted(code for family in model.families for code in family) == sorted({r[2] for r in rows})


def test_toxic_words_are_learnt_and_seen_through_disguises(spark):
    draw = random.Random(5)
    rows = []
    for i in range(400):  # invented insults stand for real ones
        words = draw.choices(ENGLISH, k=30)
        if i % 4 == 0:
            words[3:5] = draw.sample(["snorfle", "blimpo", "grubnik"], 2)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_toxicity(frame, frame)
    assert lexicon.score("you total sn0rf1e, you blіmpo") >= 0.5 > lexicon.score("the people like mills")
    assert lexicon.score("you sn0rfl3") >= 0.5  # a disguise at the end of the word
    lexicon.exceptions = ("snorfle soup",)
    lexicon._automaton = None
    assert lexicon.score("a snorfle soup for the people") < 0.5
    scored = toxicity.score_toxicity(frame.union(spark.sql("SELECT 900L, NULL, 0")), frame).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in scored if r.doc_id < 900) and len(scored) == 401
    assert toxicity.score_toxicity(frame, frame.limit(0)).filter("predicted = 1").isEmpty()


def test_short_toxic_words_are_learnt_as_a_whole(spark):
    draw = random.Random(7)
    texts = [draw.choices(ENGLISH, k=30) + (["zog"] if i % 4 == 0 else ["zogal"]) for i in range(400)]  # "zog" stands for an insult
    frame = spark.createDataFrame([(i, " ".join(t), int(i % 4 == 0)) for i, t in enumerate(texts)],
                                  "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_toxicity(frame, frame)
    assert lexicon.score("you zog") >= 0.5 > lexicon.score("a zogal by the river")


def test_open_windows_are_bounded():
    def texts():
        yield range(9000), ["x" * (1400 + i % 60) for i in range(9000)]  # no two fit into one window

    most, held, filled, seen = 0, {}, {}, {}
    for key, start, ids, total, window, offset in packing.pack_partition(
            texts(), lambda text: b"\7\0\0\0" * len(text), 2048, 1):
        assert offset == filled.get(window, 0)
        filled[window] = offset + len(ids) // 4
        seen[key] = seen.get(key, 0) + len(ids) // 4
        held[key] = total
        most = max(most, key - len(held))
    assert seen == held == {i: 1401 + i % 60 for i in range(9000)} and most < 2 * packing.MOST_OPEN
    assert sum(n != 2048 for n in filled.values()) <= 1


@pytest.mark.parametrize(("offset", "scale"), [(1000, 0.01), (0, 1e300)])
def test_neighbours_of_vectors_far_from_the_origin_or_very_long(spark, offset, scale):
    vectors = offset + scale * np.random.default_rng(3).uniform(-1, 1, size=(400, 12))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = vector_graph.nearest_neighbours(points, F.col("vec_id") % 100 == 0, k=90).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    small = (vectors - offset) / scale
    best = {(q, int(i)) for q in range(0, 400, 100) for i in np.argsort(((small - small[q]) ** 2).sum(1))[1:91]}
    assert len(found) == 360 and len(found & best) >= 0.9 * 360


def test_nearest_neighbours_reach_the_recall(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 16)).round(3)
    vectors[100:140] = vectors[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16)]
    points = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in vector_graph.nearest_neighbours(points, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(far.tolist()) if i != q)[:10]
        assert found[q] == sorted(found[q]) and len(found[q]) == 10
        hits += len({i for _, i in best} & {i for _, i in found[q]})
    assert len(found) == 15 and hits >= 0.9 * 150
    assert vector_graph.nearest_neighbours(points.limit(0), F.col("vec_id") % 100 == 0).isEmpty()


def test_reply_trees_become_ranked_conversations(spark):
    # A made-up chat with two answers to the first message.
    messages = spark.createDataFrame([
        (1, 1, None, "user", "hi </s> <|end|>\n", 0.0), (1, 2, 1, "assistant", "a<|turn|>", 0.1),
        (1, 3, 1, "assistant", None, 0.9), (1, 4, 3, "us\ner", "[INST] \\n", None)],
        "tree_id long, message_id long, parent_id long, role string, text string, score double")
    read = chat_trees.read_turns(F.col("formatted")).alias("turns")
    every = {r.leaf_id: r.turns for r in chat_trees.format_branches(messages).select("leaf_id", read).collect()}
    assert {k: [tuple(t) for t in v] for k, v in every.items()} == {
        2: [("user", "hi </s> <|end|>\n"), ("assistant", "a<|turn|>")],
        4: [("user", "hi </s> <|end|>\n"), ("assistant", ""), ("us\ner", "[INST] \\n")]}
    assert [r.leaf_id for r in chat_trees.format_branches(messages, branches=1).collect()] == [4]
    with pytest.raises(ValueError, match="reply to themselves"):
        chat_trees.reply_paths(messages.withColumn("parent_id", F.lit(1).cast("long"))).collect()


def test_main_text_of_pages():
    page = """<html><head><title>t</title><script>"</p>"</script></head><body><header><h1>Site</h1></header>
    <div class="site-menu"><a>Home</a></div><div id=main><h1>A &amp; B</h1><p>First, <b>bold&nbsp; text.<br>More of it.
    <p>Short.</p><div class="ad">Buy, now!</div></div><div id="comments"><p>I agree, truly, with all of it.</p></div>
    <form>Join</form><footer>&copy;</footer></body></html>"""  # made up for the test
    assert main_text(page) == "A & B\nFirst, bold text. More of it.\nShort."
    assert [main_text(p) for p in ("", "just text", "<p>a<p>b", "<a href='", "<!-- x")] == ["", "just text", "a\nb", "", ""]


RUNNING = "<p>A paragraph of running text that says something, and goes on for a while.</p>"


@pytest.mark.parametrize(("page", "blocks"), [  # made-up pages whose names mislead
    (f'<div class="with-sidebar"><article><h1>T</h1>{RUNNING * 3}</article></div>', 4),
    (f'<article><h1>T</h1><div class="content has-sidebar">{RUNNING * 3}</div></article>', 4),
    (f'<article><h1>T</h1>{RUNNING}<section id="search"><h2>S</h2>{RUNNING}</section><p id="social-policy">P</p></article>', 5),
    (f"<div><div>{RUNNING * 9}</div><p>A closing paragraph outside.</p></div>", 10),
    (f"<form><article>{RUNNING * 2}</article></form>", 2),
    (f'<article><h1>T</h1>{RUNNING}</article><div id="comments">{RUNNING * 9}</div><aside>{RUNNING}</aside>', 2),
    (f'<div class="ad">An advert that is longer than the article.</div><article><h1>T</h1><p>Short.</p></article><footer>{RUNNING}</footer>', 2),
    ('<article><p>Before <span class="share">Share</span>after.</p></article>', 1),
])
def test_names_never_remove_the_article(page, blocks):
    assert len(main_text(page).split("\n")) == blocks


@pytest.mark.parametrize("page", ["<a" * 20_000, "<b>" * 20_000 + "x", "<div>" * 20_000 + "x", "word " * 200_000])
def test_odd_markup_takes_time_in_proportion(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 5
