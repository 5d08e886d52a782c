"""Importance resampling, secrets and token alignment against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from cinesift.llm import alignment, known, resampling, secrets

SCHEMA = "doc_id long, text string, row string, rank int, spans string, _text string, kinds int"
# Invented secrets, none of them real.
KEY = "AKIA" + "Q7" * 8
ODD_TEXTS = [
    None, "", " ", "  two  blanks ", "one", "Ünï Bïer ½ ﬁ\n\n  b\t", "a\x1cb 's's", "<s> <|endoftext|> x", "▁under ▁", "日本語 の テキスト 😀",
    f"Password: 'abc_123' and {KEY} then {KEY[:15]} api_key=short api-key: longenough", "password: token: abcdefg",
    "token=secret=abcdef SECRET = \"x=/+9aaa\" " + "0a1b" * 6 + " " + "f" * 23, f"TOKEN\n= nothing; xoxb-{'1a' * 8} {KEY}{KEY}",
    "word " * 3000, "x" * 40_000,
]


def rows(n: int = 60) -> list[tuple]:
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgéß", k=r.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(r.choices(words, k=r.choice([2, 19, 20, 90]))) for _ in range(n)]
    texts += [*ODD_TEXTS, texts[3], texts[3], texts[3]]
    return [(i * 7 % 97, t, "clash", 1, "clash", "clash", 2) for i, t in enumerate(texts)]


def features(text: str | None) -> list[str]:
    low = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_the_most_target_like_documents_are_drawn(spark):
    docs, targets = rows(), [f"{rows()[2][1]} more", None, "A b"]
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    raw = Counter(bucket(f) for d in docs for f in features(d[1]))
    goal = Counter(bucket(f) for t in targets for f in features(t))
    s, t = raw.total() + 10_000, goal.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((goal[b] + 1) * s / ((raw[b] + 1) * t)))
    wanted = {}
    for i, text, *_ in docs:
        own = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in own)
        wanted[i] = [sum(" " not in f for f in own), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((-x[3], i) for i, x in wanted.items() if x[0] >= 20)
    for place, (_, i) in enumerate(order[: len(order) // 20], 1):
        wanted[i][4] = place
    frame = spark.createDataFrame(docs, SCHEMA).repartition(4)
    target = spark.createDataFrame([(x,) for x in targets], "text string")
    found = resampling.rank_documents(frame, target).collect()
    assert {x[0]: list(x)[1:] for x in found} == wanted and len(found) == len(docs)
    drawn = resampling.resample(frame, target)
    assert drawn.columns == frame.columns and {x[0] for x in drawn.collect()} == {i for i, x in wanted.items() if x[4]}
    assert resampling.rank_documents(frame.limit(0), target).count() == 0
    assert resampling.rank_documents(frame, target.limit(0)).count() == len(docs)


def test_repeated_rows_without_ids_are_drawn_together(spark):
    docs = spark.createDataFrame([(None, "the same words " * 9)] * 40, "doc_id long, text string")
    ranks = [x["rank"] for x in resampling.rank_documents(docs, docs).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and resampling.resample(docs, docs).count() == 40


def all_secrets(text: str | None) -> list[tuple[int, int, int, str]]:
    out = []
    for place, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text or "", re.IGNORECASE | re.ASCII if rule.any_case else 0):
            if len(m.group(rule.group)) >= rule.least:
                out.append((m.start(), place, m.end(), rule.kind))
    return sorted(out)


def test_secrets_are_found_with_their_places(spark):
    # Made-up credentials in the published formats.
    more = [
        "-----BEGIN EC PRIVATE KEY-----", f"ghp_{'aB3' * 12} é ghx_{'a' * 36}", f"AIza{'x-' * 17}y", f"sk_live_{'9z' * 8} pk_live_{'9z' * 8}",
        f"eyJ{'a' * 9}.eyJ{'b' * 9}.c-d", "gh ost p_ tok en", f"日本{'0f' * 12}日 {'0f' * 12}",
    ]
    docs = rows() + [(200 + i, t, "", 0, "", "", 0) for i, t in enumerate(more)] + [(3, f"token: {KEY}", "", 0, "", "", 0), (None, KEY, "", 0, "", "", 0)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(4)
    found = secrets.find_secrets(frame).collect()
    as_bag = lambda pairs: Counter((i, t, tuple(map(tuple, s))) for i, t, s in pairs)
    assert as_bag((x["row"]["doc_id"], x["row"]["text"], x["spans"]) for x in found) == as_bag((d[0], d[1], all_secrets(d[1])) for d in docs)
    assert {s["kind"] for x in found for s in x["spans"]} == {r.kind for r in secrets.RULES}
    saved = secrets.index_trigrams(frame)
    assert secrets.find_secrets(frame, index=saved).where("size(spans) > 0").count() == sum(bool(all_secrets(d[1])) for d in docs)
    assert secrets.find_secrets(frame.limit(0)).count() == 0
    short = secrets.summarize(secrets.find_secrets(frame.where("doc_id = 200"), {"doc_id": F.col("doc_id")}), "doc_id").first()
    assert tuple(short) == (200, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "private_key:0:30")


def test_queries_follow_from_expressions():
    ask = secrets.trigram_query
    assert ask("abcd?e") == [[frozenset({"abc", "bcd", "cde"}), frozenset({"abc", "bce"})]]
    assert ask("(foo|b)x") == [] and ask("[0-9]+") == [] and ask("a*bc") == [] and ask("(abc)*") == []
    assert ask("(ABC)+[0-9]{3}wxyz$") == [[frozenset({"abc"})], [frozenset({"wxy", "xyz"})]]


def plain_alignment(texts: list[str | None], a_path: str, b_path: str) -> list[tuple]:
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    chars = {c: i for i in range(256) for c in [chr(i)] if 33 <= i < 127 or 161 <= i != 173}
    chars |= {chr(256 + k): i for k, i in enumerate(i for i in range(256) if chr(i) not in chars)}
    cut = []
    for text in texts:
        own_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        own_b = b.encode(text) if text else []
        spell_a = [bytes(chars[c] for c in a.id_to_token(i)) for i in own_a]
        spell_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in own_b]
        if not text or not b"".join(spell_a) == b"".join(spell_b) == f" {text}".encode():
            cut.append(([], []))
            continue
        spans = []
        for ids, spelled in ((own_a, spell_a), (own_b, spell_b)):
            at, own = 0, []
            for i, raw in zip(ids, spelled, strict=True):
                own.append((at, at := at + len(raw), i))
            spans.append(own)
        cut.append(tuple(spans))
    links, groups = [], []
    for own_a, own_b in cut:
        found, first = [], 0
        for start, end, i in own_a:
            while first < len(own_b) and own_b[first][1] <= start:
                first += 1
            k = first
            while k < len(own_b) and own_b[k][0] < end:
                found.append((i, own_b[k][2]))
                k += 1
        links.append(found)
        both = sorted({x[1] for x in own_a} & {x[1] for x in own_b})
        sides = [defaultdict(list), defaultdict(list)]
        for side, own in zip(sides, (own_a, own_b), strict=True):
            g = 0
            for _, end, i in own:
                side[g].append(str(i))
                g += end == both[g]
        groups.append([f"{','.join(sides[0][g])}|{','.join(sides[1][g])}" for g in range(len(both))])
    count = Counter(x for found in links for x in set(found))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [
        (len(own_a), len(own_b), len(g), len(f), sum(count[x] == most[x[0]] for x in f), sum(count[x] for x in f),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for (own_a, own_b), g, f in zip(cut, groups, links, strict=True)
    ]


def test_alignment_links_overlapping_tokens(spark, monkeypatch):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = rows()
    wanted = Counter((d[0], *x) for d, x in zip(docs, plain_alignment([d[1] for d in docs], *files), strict=True))
    frame = spark.createDataFrame(docs, SCHEMA).repartition(4)
    found = alignment.align_documents(frame, *files)
    assert Counter((x["row"]["doc_id"], *x[1:]) for x in found.collect()) == wanted
    assert alignment.align_documents(frame.limit(0), *files).count() == 0
    assert decoders.ByteLevel().decode(["Ġx"]) == " x"


def test_common_keys_stay_known(monkeypatch):
    monkeypatch.setattr(known, "MOST_KEYS", 10)

    class Lengths(known.Known):
        def __init__(self):
            super().__init__()
            self.runs, self.learned = known.Runs(int), Counter()

        def learn(self, keys):
            self.learned.update(keys)
            self.runs.add(known.np.array([len(k) for k in keys]), known.np.ones(len(keys), int))

        def keep(self, places):
            self.runs.keep(places)

    lengths = Lengths()
    for i in range(50):
        keys = ["often", "so", "often", *["x" * (i + k + 5) for k in range(3)]]
        assert lengths.runs.at(lengths.find(keys)).tolist() == [len(k) for k in keys]
    assert len(lengths.places) <= 13 and lengths.learned["often"] == lengths.learned["so"] == 1
