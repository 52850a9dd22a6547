"""Token files, ranked search and the filter audit against plain computations on rows made up for these tests."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillscope.llm import filter_audit, lexical_search, queries, token_files

WORDS = ["the", "Sea", "of", "river", "König", "élan", "x1", "a", "don't", "storm.", "ACME", "50%", "  ", "\n\n", "\t", " ", "ship,"]
#: Extra columns whose names the operators use themselves.
CLASH = ["1 as n", "'x' as ids", "2 as place", "3 as part", "4 as score", "5 as content", "6 as failed"]


@pytest.fixture(scope="module")
def tokenizer():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = [None, "", " ", "\n \n", "one", "!!"] + [" ".join(rng.choices(WORDS, k=rng.randrange(1, 150))) for _ in range(80)]
    rows += rows[10:20] + ["copied text"] * 12 + [" ".join(f"w{rng.randrange(9000)}" for _ in range(30_000))]
    return dict(enumerate(rows, start=7))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, [None, "", "de", "en"][k % 4]) for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", *CLASH).repartition(5)


@pytest.mark.parametrize("width", [1, 5, 8, 16, 17, 31, 32])
def test_ids_of_any_width_come_back(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003)
    packed = token_files.pack_ids(ids, width)
    assert len(packed) == -(-1003 * width // 8)
    assert token_files.unpack_ids(packed, width, 1003).tolist() == ids.tolist()
    assert token_files.pack_ids(ids[:0], width) == b""


def test_encoder_gives_the_ids_of_the_tokenizer(tokenizer):
    rng, plain = random.Random(1), Tokenizer.from_str(tokenizer)
    parts = ["a", " ", "  ", "\n", " the", "　", " ", "'s", "<|endoftext|>", "é", "12", "!!", "\x1c", "\x85", "。"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    coded = token_files.encoder(tokenizer)(pa.array([*texts, None]))
    assert [c.tolist() for c in coded] == [plain.encode(t, add_special_tokens=False).ids for t in texts] + [[]]


def test_token_files_hold_all_documents_in_order(spark, docs, texts, tokenizer, tmp_path):
    plain = Tokenizer.from_str(tokenizer)
    files = token_files.write_token_files(docs, tokenizer, end_id=3, folder=str(tmp_path)).collect()
    assert sum(f["documents"] for f in files) == len(texts)
    start, held = 0, iter(texts.items())
    for file in files:
        opened = token_files.TokenFile(file["path"])
        assert file["first_id"] == start and opened.width == 16
        for doc_id, place, ids in opened.documents():
            known, text = next(held)
            assert (doc_id, ids.tolist()) == (known, [*plain.encode(text or "", add_special_tokens=False).ids, 3])
            assert place + file["first_id"] == start
            assert opened.read(place + 1, place + len(ids)).tolist() == ids.tolist()[1:]
            start += len(ids)
    odd = spark.createDataFrame([(None, "no id"), (2, "b"), (2, "b"), (1, "a")], "doc_id long, text string")
    back = token_files.read_token_files(token_files.write_token_files(odd, tokenizer)).orderBy("start").collect()
    assert [r["doc_id"] for r in back] == [None, 1, 2, 2]
    assert token_files.read_token_files(token_files.write_token_files(odd.limit(0), tokenizer)).count() == 0


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def test_ranking_equals_a_full_scan(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS", 2)
    items = {1: "The river of storm, élan", 2: "copied TEXT w17", 3: "nowhere", 4: None, 5: "a don t x1 w5 w6 w7"}
    counts = {k: Counter(_terms(t)) for k, t in texts.items() if _terms(t)}
    total, size = sum(c.total() for c in counts.values()), len(counts)
    holding = Counter(t for c in counts.values() for t in c)
    expected = []
    for item, text in items.items():
        scores = []
        for k, c in counts.items():
            m = 100 - 50 + 50 * c.total() * size // total
            weight = lambda t: math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in {*_terms(text)} if t in c), k))
        expected += [(item, n, k, -s) for n, (s, k) in enumerate(sorted(scores)[:8], start=1) if s]
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string").selectExpr("*", "1 as rank", "2 as doc_id")
    found = lexical_search.rank_documents(docs, asked, k=8)
    assert sorted(map(tuple, found.collect())) == expected
    assert lexical_search.rank_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.limit(0)).count() == 0


def test_audit_equals_running_the_filters_in_every_order(spark, docs, texts):
    labels = {k: (k % 3 == 0, k % 5 == 0) for k in texts if k % 2}
    table = [(k, int(a), int(b)) for k, (a, b) in labels.items()] + [(9, None, None), (None, 1, 1), (11, 1, 1), (11, 1, 1)]
    labels[11] = (True, True)
    rows, seen = [], set()
    for k, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len({*words}) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        rows.append((["", "", "de", "en"][k % 4], {f for f, failed in fails.items() if failed}, *labels.get(k, (False, False))))
    expected, shapley = {}, Counter()
    for part in ["", "de", "en"]:
        for order in map("".join, permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, start=1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                own = [r for r in rows if r[0] == part and f in r[1]]
                shapley[part, f] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), len(own) - len(gone), sum(r[1] == {f} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone),
                )
    judged = filter_audit.judge_documents(docs, spark.createDataFrame(table, "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_filters(judged, "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert filter_audit.audit_filters(judged.limit(0), "ABCDE").count() == 0


def test_queries_cover_whole_tables(spark, data_dir, tokenizer):
    folder = f"{data_dir}/sf0.001"
    known = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    plain, start = Tokenizer.from_str(tokenizer), 0
    for row in queries.token_file_digest(spark, folder).orderBy("doc_id").collect():
        ids = [*plain.encode(known.pop(row["doc_id"]) or "", add_special_tokens=False).ids, 0]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not known
    assert queries.benchmark_rankings(spark, folder).where("rank = 1").count() > 0
    assert queries.filter_order_audit(spark, folder).where("step = 5").count() % 120 == 0
