"""Benchmark leaks, source mixes, shards, page addresses and page texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from cinesift.llm import html, leaks, mixing, sharding, simhash, urls

SCHEMA = "doc_id long, text string, lang string, source string, row string, size int"


def words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n)]


def test_leaks_are_found_also_when_edited(spark):
    r = random.Random(2)
    items = [words(r, 30) for _ in range(5)]
    filler = lambda: " ".join(words(r, 60))
    edited = [w if k % 8 else "changed" for k, w in enumerate(items[1])]
    shifted = items[2][:10] + ["and", "more"] + items[2][10:]
    texts = [
        filler(), f"{filler()} {' '.join(items[0])} {filler()}", f"{filler()} {' '.join(edited)}", " ".join(shifted).upper(),
        f"{filler()} {' '.join(items[3][:9])} {filler()}", None, "", ", ".join(items[4]),
    ]
    docs = spark.createDataFrame([(i, t, None, None, "", 0) for i, t in enumerate(texts)], SCHEMA)
    tests = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (10, "too short")], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in leaks.find_leaks(docs, tests).collect()}
    assert found == {(1, 0), (2, 1), (3, 2), (7, 4)}
    assert {x["doc_id"] for x in leaks.remove_leaks(docs, tests).collect()} == {0, 4, 5, 6}
    assert leaks.remove_leaks(docs, tests.limit(0)).count() == len(texts)
    assert leaks.find_leaks(docs.limit(0), tests).count() == 0


def test_short_items_are_found_by_their_exact_words(spark):
    r = random.Random(6)
    chinese = "法国的首都是哪座城市"
    clean = [" ".join(words(r, 200)) for _ in range(40)] + ["the of " * 300, "今天天气很好我们去公园散步吧"]
    docs = clean + [f"{clean[0]} Which zebra, quickly! sang {clean[1]}", f"{clean[2]}{chinese}{clean[3]}", f"好{chinese[:4]}吗"]
    items = ["which zebra quickly sang", chinese, chinese[:4], "the of", "", None, "which zebra sang quickly"]
    frame = spark.createDataFrame([(i, t, None, None, "", 0) for i, t in enumerate(docs)], SCHEMA)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    n = len(clean)
    assert {(x["doc_id"], x["item_id"]) for x in leaks.find_leaks(frame, tests).collect()} == {(n, 0), (n + 1, 1), (n + 1, 2), (n + 2, 2)}
    assert leaks.remove_leaks(frame, tests).count() == n


def test_a_repeated_id_does_not_lose_another_text(spark):
    texts = {0: "one text of some words that two rows share", 1: "quite another text with words of its own here"}
    rows = [(3, texts[0]), (5, texts[0]), (5, texts[1]), (5, texts[1])]
    docs = spark.createDataFrame([(i, t, None, None, "clash", 0) for i, t in rows], SCHEMA)
    assert sorted((x["doc_id"], x["text"]) for x in simhash.keep_one_of_each(docs).collect()) == [(3, texts[0]), (5, texts[1])]


def test_targets_are_shared_out_by_weight():
    shares = mixing.share_out({"a": 10, "b": 1000, None: 500}, (5, 2, 1), 1.5)
    assert shares["a"] == 20 and sum(shares.values()) == pytest.approx(1.5 * 1510)
    assert shares["b"] == pytest.approx(2 * shares[None])


def test_a_mix_comes_near_its_targets(spark):
    r = random.Random(4)
    rows = [(i, " ".join("w" * r.randint(1, 200)), None, r.choice(["a", "a", "b", "c", None]), "clash", -1) for i in range(600)]
    rows += [(1000, None, None, "a", "", 0), (1001, "", None, "empty", "", 0)] + [rows[0]] * 200
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    mixed = mixing.mix(docs).cache()
    assert mixed.count() == len(rows) and mixed.where("copies < 0 OR copies > 2").count() == 0
    for x in mixed.groupBy("row.source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("got")).collect():
        assert abs(x["got"] - x["t"]) <= 100
    again = mixing.mix(docs.repartition(3)).groupBy("row.doc_id").agg(F.sum("copies").alias("n"))
    first = mixed.groupBy("row.doc_id").agg(F.sum("copies").alias("n"))
    assert again.exceptAll(first).count() == 0
    assert mixing.repeat_rows(docs).columns == docs.columns and mixing.repeat_rows(docs.limit(0)).count() == 0


def test_small_sources_meet_their_targets(spark):
    r = random.Random(8)
    lengths = {"ten": [r.randint(50, 900) for _ in range(10)], "giant": [9000] + [r.randint(20, 150) for _ in range(99)], "one": [700], None: [400] * 8}
    rows = [(s, n) for s, sizes in lengths.items() for n in sizes]
    mixed = mixing.mix(spark.createDataFrame(rows, "source string, n long"), size=F.col("n"))
    got = mixed.groupBy("row.source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("got"), F.max("copies").alias("most"))
    found = {x["source"]: x for x in got.collect()}
    assert all(x["most"] <= 2 for x in found.values())
    assert all(abs(found[s]["got"] - found[s]["t"]) <= 0.01 * found[s]["t"] for s in ("ten", "giant"))
    # Documents of one length only can miss by half of it.
    assert abs(found["one"]["got"] - found["one"]["t"]) <= 350 and abs(found[None]["got"] - found[None]["t"]) <= 200


def test_shards_are_even_and_keep_groups_together(spark):
    rows = [(i, f"text {i % 97}" if i % 3 else f"own {i}", None, None, "clash", 0) for i in range(2000)]
    rows += [(None, "hot", None, None, "", 0)] * 1000  # a third of all rows
    dealt = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), "doc_id", F.xxhash64("text"), 24).cache()
    shards = dealt.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("a"), F.max("slot").alias("b"), F.countDistinct("slot").alias("d")).collect()
    assert len(shards) == 24 and {x["n"] for x in shards} == {125}
    assert all((x["a"], x["b"], x["d"]) == (0, x["n"] - 1, x["n"]) for x in shards)
    split = dealt.where("row.text <> 'hot'").groupBy("row.text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()
    assert split <= 23 + 10
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), "doc_id", F.xxhash64("text"), 24).count() == 0


def test_large_groups_take_no_more_shards_than_they_need(spark):
    sizes = {"third": 800, "tight": 95}  # of 2400 rows in shards of 100
    texts = [name for name, n in sizes.items() for _ in range(n)]
    texts += [f"own {i}" for i in range(2400 - len(texts))]
    docs = spark.createDataFrame([(i, t, None, None, "", 0) for i, t in enumerate(texts)], SCHEMA)
    dealt = sharding.assign_shards(docs, "doc_id", F.xxhash64("text"), 24)
    found = {x["text"]: x["n"] for x in dealt.groupBy("row.text").agg(F.countDistinct("shard").alias("n")).collect()}
    assert found["third"] == 8 and found["tight"] <= 2


def test_every_sentence_in_common_is_a_link(spark):
    """Made-up texts of 20 sentences; each pair of neighbours shares one sentence, the last two share three."""
    own = lambda i: [f"sentence number {k} is only in text {i}" for k in range(18)]
    shared = lambda i: [f"this long sentence is in texts {i} and {i + 1}"]
    texts = [(i, ". ".join(own(i) + shared(i - 1) + shared(i) + ([f"the end has line {k} of its own" for k in "ab"] if i > 7 else []))) for i in range(10)]
    pairs = spark.createDataFrame(texts, "group long, text string").select("group", F.explode(sharding.sentence_links(F.col("text"))).alias("link"))
    found = sharding.shared_links(pairs).groupBy("link").agg(F.sort_array(F.collect_list("group")).alias("of"), F.max("weight").alias("n")).collect()
    assert sorted((*x["of"], x["n"]) for x in found) == [(i, i + 1, 3 if i == 8 else 1) for i in range(9)]


def test_linked_groups_move_to_one_shard(spark):
    # 300 families of four edited copies, among 1200 texts without links; one sentence is in a third of all texts.
    same = "This sentence stands in very many of the documents."
    texts = [f"Here the long first sentence of family {i // 4} begins. And this is edit {i} of its second one." for i in range(1200)]
    texts += [f"Nothing else says what text {i} says here." for i in range(1200)]
    texts = [f"{t} {same}" if i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, None, None, "", 0) for i, t in enumerate(texts)], SCHEMA)
    cut = {}
    for rounds in (0, sharding.ROUNDS):
        dealt = sharding.assign_shards(docs, "doc_id", F.xxhash64("text"), 24, sharding.sentence_links(F.col("text")), rounds)
        shard = {x["doc_id"]: x["shard"] for x in dealt.select("row.doc_id", "shard").collect()}
        assert sorted(Counter(shard.values()).values()) == [100] * 24
        cut[rounds] = sum(len({shard[i + k] for k in range(4)}) - 1 for i in range(0, 1200, 4))
    assert cut[0] > 800 and cut[sharding.ROUNDS] < 300


def test_addresses_are_judged_by_rules_then_words(spark):
    rules = [urls.Rule("allow", "com/"), urls.Rule("block", "example.com/en/"), urls.Rule("allow", "www.example.com/en/")]
    pages = [
        ("http://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://best-casino.example.org/news", "best-casino.example.org", "/news", None, "block"),
        ("https://bestcasino.example.net", "bestcasino.example.net", "", None, "block"),
        ("https://garden.example.org/news#a", "garden.example.org", "/news", None, "allow"),
        ("no address", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    text = "<p>the best garden news " * 9
    frame = spark.createDataFrame([(i, p[0], text) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = sorted(urls.judge_pages(frame, rules).collect())
    assert [tuple(r)[1:5] for r in found] == [p[1:] for p in pages]
    assert urls.judge_pages(frame.limit(0), rules).count() == 0


def test_rare_words_of_addresses_count_however_many_there_are(spark):
    r = random.Random(5)
    many = sorted({"".join(r.choices("abcdefghij", k=9)) for _ in range(60_000)})
    common = "".join(f"<p>{w} {w}" for w in many)
    pages = [("http://warez.example.org/", common), ("http://quietgarden.example.org/", "quiet garden")]
    pages += [(f"http://site{i}.example.org/{'/'.join(many[i::20])}", "") for i in range(20)]
    pages += [(f"http://other{i}.example.org/{'/'.join(many[i::20])}", "") for i in range(20)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {x["page_id"]: x["verdict"] for x in urls.judge_pages(frame, []).collect()}
    assert len(found) == len(pages) and found[0] == "block" and found[1] == "allow"


def test_names_are_split_into_their_most_frequent_words(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    text = f"<p>quiet garden a {'the rapist therapist ' * 5} gardener {long_word}"
    pages = spark.createDataFrame([(text,), (None,)], "html string")
    names = ["quietgarden", "therapist", "x", "qqquiet", long_word, "z" * 3000]
    found = urls.split_names(spark.createDataFrame([(n,) for n in names * 2], "name string"), urls.word_counts(pages))
    expected = [["quiet", "garden"], ["therapist"], ["x"], ["qq", "quiet"], [long_word], ["z" * 3000]]
    assert {x["name"]: x["words"] for x in found.collect()} == dict(zip(names, expected, strict=True))


def test_splits_cost_least_of_all():
    r = random.Random(3)
    for _ in range(200):
        name = "".join(r.choices("ab", k=r.randint(1, 8)))
        costs = {"".join(r.choices("ab", k=r.randint(2, 4))): r.uniform(1, 9) for _ in range(4)}

        def cost(words, costs=costs):
            return sum(min(costs.get(w, 99), 7 + math.log(10) * (len(w) - 1)) for w in words)

        cuts = [[i for i in range(1, len(name)) if mask >> i & 1] for mask in range(0, 2 ** len(name), 2)]
        ways = [[name[i:j] for i, j in zip([0, *c], [*c, len(name)], strict=True)] for c in cuts]
        known = [(i, j, costs[name[i:j]]) for i in range(len(name)) for j in range(i + 1, len(name) + 1) if name[i:j] in costs]
        found = urls.best_split(name, known, 7)
        assert "".join(found) == name and math.isclose(cost(found), min(map(cost, ways)))


@pytest.mark.parametrize("given", [False, True])
def test_hosts_of_an_unlisted_trade_are_blocked_by_their_other_words(spark, given):
    # Made-up hosts. No list names bingo or knitting; bonus and wool keep company with labelled hosts.
    bad = [f"{w}bonus{i}.example.org" for i, w in enumerate(["casino", "poker", "jackpot"] * 10)]
    good = [f"garden{w}{i}.example.org" for i, w in enumerate(["tools", "wool", "plants"] * 10)]
    asked = {"bingobonus.example.net": "block", "knittingwool.example.net": "allow"}
    text = "<p>casino poker jackpot bonus garden tools wool plants bingo knitting"
    frame = spark.createDataFrame([(i, f"http://{h}/en/", text) for i, h in enumerate([*bad, *good, *asked])], "page_id long, url string, html string")
    labelled = spark.createDataFrame([(h, True) for h in bad] + [(h, False) for h in good], "host string, bad boolean") if given else None
    found = {x["host"]: x["verdict"] for x in urls.judge_pages(frame, [], labelled).collect()}
    assert {h: found[h] for h in asked} == asked
    assert all(found[h] == "block" for h in bad) and all(found[h] == "allow" for h in good)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=1>Menu</a></nav>
<div class="cookie-notice">We use cookies</div>%s<aside>More</aside><div id="comments"><p>First!</p></div>
<form><p>Sign up</p></form><footer>&copy; us</footer></body>"""
BODY = "<h1>A  &amp; B</h1><p>First <b>bold</b>\n text of some length, with words.<p>Second&nbsp;one<br>goes on<ul><li>x<li>y</ul><script>'</p>'</script>"
LINES = "A & B\nFirst bold text of some length, with words.\nSecond one goes on\nx\ny"


@pytest.mark.parametrize("wrap", ["<article>%s</article>", "<main><div>%s</div></main>", "<div class=post>%s</div>"])
def test_the_article_is_extracted_whole(wrap):
    assert html.main_text(PAGE % (wrap % BODY)) == LINES


LONG = "".join(f"<p>Paragraph {i} of the story, with many words and no links.</p>" for i in range(5))
STORY = [f"Paragraph {i} of the story, with many words and no links." for i in range(5)]
TEASERS = "".join(f"<div><h3><a href=/{i}>Other story {i}</a></h3><p>It begins.</p></div>" for i in range(6))


def test_an_article_in_two_elements_is_taken_without_teasers():
    assert html.main_text(f"<div><article><h1>A</h1>{LONG}</article><article>{LONG}</article></div>").split("\n") == ["A", *STORY, *STORY]
    assert html.main_text(f"<main><a href=/1>One</a> <a href=/2>Two</a><div>{LONG}</div></main>").split("\n") == STORY
    page = f"<main><h1>A</h1>By <a href=/me>me</a> today<div>{LONG}</div><section><p>The <a href=/e>end</a> is near.</section><div>{TEASERS}</div></main>"
    assert html.main_text(page).split("\n") == ["A", "By me today", *STORY, "The end is near."]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><main>%s</main><div class="sidebar"><p>Side</p></div></div>',
        '<div class="has-sidebar"><div>%s</div><div class="sidebar"><p>Side</p></div></div>',
        '<main><div class="has-sidebar"><article>%s</article></div></main>',
        "<article>%s</article><div id=comments>" + "<div class=comment><article class=comment-body><p>I liked this story a lot, thank you.</article></div>" * 20 + "</div>",
    ],
)
def test_labels_of_wrappers_do_not_remove_the_article(page):
    assert html.main_text(page % LONG).split("\n") == STORY


@pytest.mark.parametrize("inner", ["%s", "<main>%s</main>", "<div class=sidebar><p>Side</p></div><article>%s</article>"])
def test_a_form_around_the_whole_page_keeps_the_article(inner):
    sign_up = "<form action=/join><p>Join our letter for news every week.</p><input name=mail></form>"
    page = f"<form id=aspnetForm method=post><nav><a href=/>Home</a></nav>{inner % (LONG + sign_up)}</form>"
    assert html.main_text(page).split("\n") == STORY


def test_other_columns_of_pages_stay(spark):
    pages = spark.createDataFrame([(1, "<p>one", "own", "old")], "page_id long, html string, _html string, text string")
    assert html.extract_text(pages).first().asDict() == {"page_id": 1, "_html": "own", "text": "one"}


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + "deep text" + "</div>" * 20_000
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "plain & simple"), (4, deep), (5, "<p"), (6, "<nav>x</nav>")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html.extract_text(pages).collect()}
    assert {k: found[k] for k in (1, 2, 3, 4, 6)} == {1: "", 2: "", 3: "plain & simple", 4: "deep text", 6: ""}


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    r = random.Random(8)
    rows = [(i, " ".join(words(r, 40)), "aa", "s", "clash", 0) for i in range(40)]
    rows += [(50, rows[0][1], None, None, "", 0), (51, None, None, None, "", 0), (52, "123", "aa", None, "", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, rows[3][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, counts = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(",", "").split()[::2], name
        counts.append(docs.count())
    assert counts[:3] == [41, 40, 39]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == counts[3]
