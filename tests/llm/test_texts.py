"""Fingerprints, repeated passages, near-duplicates, languages and token files against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinesift.llm import fingerprints, language, simhash, spans, tokens

SCHEMA = "doc_id long, text string, lang string, source string, row string, _key int"


def made_up(n: int = 60, seed: int = 1) -> list[tuple]:
    """Invented documents: random words, copies, shared passages, odd white space, empty and null rows."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeéß", k=r.randint(1, 7))) for _ in range(400)]
    shared = " ".join(r.choices(words, k=30))
    texts: list[str | None] = []
    for i in range(n):
        text = " ".join(r.choices(words, k=r.choice([3, 25, 80, 300])))
        texts.append(f"{text[:200]} {shared}\n{text[200:]}" if i % 4 == 0 else text)
    texts += [texts[1], texts[2] + " end", "", None, " \t\n", "one", "a\x1cb c d", "x " * 500, shared]
    return [(i * 7 % 101, t, None, None, "clash", i) for i, t in enumerate(texts)]


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_estimate_shared_shingles(spark):
    rows = sorted(made_up(), key=lambda r: -r[0])
    found = by_id(fingerprints.compare_with_next(frame(spark, rows)))
    errors = []
    for (i, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following = text or "", following or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        sets = []
        for t in (text, edited):
            w = t.encode().split()
            sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))})
        errors.append(found[i]["near_edited"] - len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.2
    assert fingerprints.compare_with_next(frame(spark, [])).count() == 0
    equal = fingerprints.add_fingerprint(frame(spark, rows)).groupBy("text").agg({"fingerprint": "approx_count_distinct"}).collect()
    assert {r[1] for r in equal} == {1}


def test_repeated_passages_match_a_plain_search(spark):
    rows = sorted(made_up())
    found = by_id(spans.remove_repeats(frame(spark, rows)))
    seen: set[tuple] = set()
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), sum(gone), kept)
    assert spans.remove_repeats(frame(spark, [])).count() == 0


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(12)]
    bits = [b ^ sum(1 << k for k in r.sample(range(64), r.randint(0, 4))) for b in base for _ in range(12)]
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(bits)]
    links = simhash._links(simhash._with_neighbours(spark.createDataFrame(rows, "doc long, bits long").dropDuplicates(["bits"])), 3)
    roots = {row["id"]: row["root"] for row in simhash.components(links).collect()}
    first = {x: min(i for i, y in enumerate(bits) if y == x) for x in bits}
    group = {x: first[x] for x in bits}
    for _ in bits:  # spread the smallest member over all links until nothing changes
        new = {x: min(group[y] for y in group if (x ^ y).bit_count() <= 3) for x in group}
        if new == group:
            break
        group = new
    assert {x: roots.get(first[x], first[x]) for x in group} == group


def test_near_duplicate_rows(spark):
    rows = made_up() + [(None, "no id", None, None, "", 0), (None, "no id", None, None, "", 0), (500, None, None, None, "", 0)]
    docs = frame(spark, rows)
    groups = simhash.near_duplicates(docs)
    assert groups.count() == len(rows)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(set(texts)) == len(texts) == groups.select("component").distinct().count()
    assert texts.count("no id") == 1 and simhash.keep_one_of_each(frame(spark, [])).count() == 0
    assert simhash.fingerprint("One TWO three") == simhash.fingerprint("one two\nthree") != 0 == simhash.fingerprint(None)


def test_a_row_without_id_does_not_name_its_group(spark):
    docs = frame(spark, [(i, "the same text for all", None, None, "", 0) for i in (7, None, 3)])
    groups = simhash.near_duplicates(docs).select(simhash.as_id("key").alias("id"), simhash.as_id("component").alias("group"))
    assert {tuple(r) for r in groups.collect()} == {(7, 3), (None, 3), (3, 3)}
    assert [r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()] == [3]


def test_rare_languages_keep_examples_among_many(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_WINDOWS", 30)
    names = ["common"] * 400 + ["rare1", "rare2", "rare3"]
    docs = frame(spark, [(i, f"text in {a}", a, None, "", 0) for i, a in enumerate(names)])
    assert language.train_on(docs).languages == ["common", "rare1", "rare2", "rare3"]


def test_language_of_unseen_texts(spark):
    r = random.Random(5)
    alphabets = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "éèàçùâêî"}
    rows = [(i, " ".join("".join(r.choices(alphabets[a], k=5)) for _ in range(50)), a, None, "", 0) for i, a in enumerate(list(alphabets) * 60)]
    docs = frame(spark, rows)
    net = language.train_on(docs.where("doc_id < 150"))
    odd = [(-1, None, "aa", None, "", 0), (-2, "12 ½ ² !", None, None, "", 0), (-3, "", None, None, "", 0)]
    found = by_id(language.predict(docs.where("doc_id >= 150").union(frame(spark, odd)), net, {"doc_id": docs["doc_id"]}))
    assert all(found[i]["lang_pred"] == a for i, _, a, *_ in rows if i >= 150)
    assert {found[i]["lang_pred"] for i in (-1, -2, -3)} == {"und"}
    kept = language.keep_identified(frame(spark, odd + rows[:5]), net)
    assert kept.columns == docs.columns and kept.count() == 5
    assert language.train_on(frame(spark, [])) is None
    assert language.keep_identified(frame(spark, rows[:5]), None).count() == 5


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = sorted(made_up())
    tokens.write_tokens(frame(spark, rows), str(tmp_path / "t"), path)
    found = by_id(tokens.read_tokens(spark, str(tmp_path / "t")))
    library, start = Tokenizer.from_file(path), 0
    expected = {}
    for i, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, tokens.END], "<u4")
        expected[i] = ids
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    block = spark.read.parquet(str(tmp_path / "t")).where("size(doc_ids) > 2").first().asDict()
    one = tokens.expand(tokens.grammar_of(block), block["ends"][0], block["ends"][1])  # the second document alone
    assert (one == expected[block["doc_ids"][1]]).all()


@pytest.mark.parametrize("ids", [[], [5], [7] * 999, [1, 2] * 400, [3, 4, 5, 1] * 300])
def test_grammars_expand_to_their_input(ids):
    grammar = tokens.compress(np.array(ids, np.uint32), 100)
    assert tokens.expand(grammar).tolist() == ids
    assert len(grammar.symbols) < len(ids) / 3 or len(ids) < 2 or 1 in ids
