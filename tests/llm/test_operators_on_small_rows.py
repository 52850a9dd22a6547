"""Every corpus operator against a plain computation on rows made up for these tests."""

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tillscope.llm import (
    automaton_dedup,
    decontamination,
    golay_dedup,
    html_text,
    inner_products,
    language_id,
    line_dedup,
    packing,
    repeated_windows,
    suffix_array_dedup,
    url_rules,
)

WORDS = "the sea of a land and storm river König élan ship.".split()
#: Extra columns whose names the operators use themselves.
CLASH = ", 1 as n_lines, 'x' as rest, 2 as spans, 3 as run, 'k' as lang_pred, 4 as pos, 'u' as host"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared, line = words(60), "  A Line that Many share\t"
    rows = [None, "", " \n\n ", "one", shared, shared, words(3000)]
    rows += [f"{words(rng.randrange(80))}\n{line}\n{words(5)} {shared}\n{words(rng.randrange(40))}" for _ in range(25)]
    rows += [f"{line.upper()}\nshort\nshort\n{words(30)}" for _ in range(5)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return frame.selectExpr("*", *CLASH.strip(", ").split(", ")).repartition(3)


def test_lines(docs, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    owners = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            owners[key(line)].add(k)
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(owners[key(x)]) < 2 or min(owners[key(x)]) == k]
        assert (found[k]["text"], found[k]["n_dropped"]) == ("\n".join(kept), len(lines) - len(kept))
        assert found[k]["rest"] == "x"


def test_urls(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x", "allow"), ("net", "/y/z", "block"), (None, "/", "block")]
    urls = [None, "", "a.com/x/", "http://A.com/x/1?q", "http://b.a.com/xy", "s://net/y/zz", "s://xnet/y/z", "s://a.com", "s://.../" + "/" * 3000]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string").selectExpr("*", "1 as fit", "2 as digest")
    rule_table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rule_table).collect()}
    for k, url in enumerate(urls):
        host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if "://" in (url or "") else ("", "")
        fit = [(len(h + p), h + p, v) for h, p, v in rules if h and ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        assert found[k] == (max(fit)[1:] if fit else (None, "allow")), url


def test_fingerprints_and_their_groups(spark, docs, texts):
    found = {r["doc_id"]: r for r in golay_dedup.near_duplicates(docs).collect()}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert found[k]["fingerprint"] % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert found[0]["component_id"] == found[2]["component_id"] == 0 and found[5]["component_id"] == 4


def test_keys_of_fingerprints_are_never_broadcast(spark):
    nodes = spark.createDataFrame([(1, 0), (2, 7), (3, 255)], "node long, fingerprint long")
    links = golay_dedup._links(nodes, 3)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {tuple(r) for r in links.collect()} == {(1, 2)}


def test_golay_keys_miss_no_pair_within_three_bits():
    rng, patterns = np.random.default_rng(1), golay_dedup._patterns()
    assert (patterns >= 0).sum(1).tolist().count(6) == 1771
    a = rng.integers(-(2**63), 2**63 - 1, 3000)
    b = a.copy()
    for _ in range(3):
        b ^= np.left_shift(np.int64(1), rng.integers(0, 64, len(a)))
    near, all_near = golay_dedup._codewords(a, patterns[:, :1]), golay_dedup._codewords(b, patterns)
    met = [(x == y).any(1) for x, y in zip(near, all_near, strict=True)]
    assert (sum(m.astype(int) for m in met) >= 2).all()


@pytest.mark.parametrize("together", [256, 1])
def test_repeated_strings_and_passages(docs, texts, together, monkeypatch):
    monkeypatch.setattr(repeated_windows, "TOGETHER", together)
    length, window = 60, 8
    counts = Counter(b[i : i + length] for t in texts.values() for b in [(t or "").encode()] for i in range(len(b) - length + 1))
    strings = {r["doc_id"]: r for r in suffix_array_dedup.drop_repeated_strings(docs, length, keep_first=False).collect()}
    passages = {r["doc_id"]: r for r in automaton_dedup.drop_copied_passages(docs, window).collect()}
    seen = set()
    for k, text in sorted(texts.items()):
        own = (text or "").encode()
        gone = {j for i in range(len(own) - length + 1) if counts[own[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(strings[k]["kept"]) == bytes(b for i, b in enumerate(own) if i not in gone)
        assert strings[k]["n_removed"] == len(gone)
        words, gone = (text or "").split(), set()
        for i in range(len(words) - window + 1):
            gone.update(range(i, i + window) if tuple(words[i : i + window]) in seen else ())
            seen.add(tuple(words[i : i + window]))
        assert passages[k]["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_benchmark_passages(spark, docs, texts):
    words = texts[6].split()
    quoted = {1: " ".join(words[500:540]).upper(), 2: " ".join([*words[900:920], "new", *words[921:941]]), 3: "", 4: None, 5: "not in any text at all"}
    items = spark.createDataFrame(list(quoted.items()), "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert [(r["doc_id"], r["similarity"]) for r in found if r["item_id"] == 1] == [(6, 1.0)]
    assert all(r["similarity"] >= 0.8 for r in found) and not {3, 4, 5} & {r["item_id"] for r in found}


@pytest.mark.parametrize("together", [16_384, 20])
def test_inner_products(spark, together, monkeypatch):
    monkeypatch.setattr(inner_products, "SHARD_VECTORS", together)
    monkeypatch.setattr(inner_products, "BLOCK_QUERIES", together)
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.integers(-9, 9, (700, 5)), np.zeros((5, 5), int), np.full((9, 5), 3)])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(9000, None), (9001, [1, None, 1, 1, 1]), (9002, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = inner_products.top_inner_products(frame, F.col("vec_id") % 7 == 0, k=4).collect()
    expected = set()
    for q in range(0, len(vectors), 7):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:4]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected


def test_packing_loses_no_token(docs, texts):
    vocabulary = {c + end: 2 * i + k for i, c in enumerate(map(chr, range(33, 256))) for k, end in enumerate(("", "</w>"))}
    tokenizer = Tokenizer(models.BPE(vocabulary, [], end_of_word_suffix="</w>"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    json.loads(tokenizer.to_str())
    pieces = packing.pack_documents(docs, tokenizer.to_str(), end_id=2, window=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for k, text in texts.items():
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in sorted(by_doc[k], key=lambda p: p["start"])])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        total = sum(p["length"] for p in own)
        assert [p["offset"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert total <= 256 and total & (total - 1) == 0


def test_windows_hold_all_related_documents_first():
    def first_window(texts, window):
        holding = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=400)
        idf = np.log1p((len(texts) - holding + 0.5) / (holding + 0.5))
        return {k for k, *_ in next(packing.windows(texts, idf, 50.0, window))}

    alone = np.arange(200, 280, dtype="<u4")
    # What the two share are not the rarest terms of the longer one.
    assert first_window([np.arange(100, dtype="<u4"), alone, np.arange(50, 100, dtype="<u4")], 150) == {0, 2}
    short = [np.array([5, 6], "<u4")] * 100
    assert first_window([np.arange(100, dtype="<u4"), alone, *short], 300) == {0, *range(2, 102)}


def test_encoder_gives_the_ids_of_the_tokenizer():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(str(path)), random.Random(5)
    signs = [*"abcdestABCİıΣσςßéÉñ漢かД🙂ﬁǅẞ.,!?'-_*(|>059 \t\n\x01\x1c\x85\xa0\u0303\u200d", "'s", "the", "ship "]
    odd = [None, "", " ", "\x01", "a\x01 b", "x" * 5000, "a<|endoftext|>b, <|endoftext|>."]
    odd += ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(5000)]
    encode = packing.encoder(path.read_text(encoding="utf-8"), end_id=2)
    for texts in (odd, [t for t in odd if "\x01" not in (t or "")], [None], []):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encode(pa.array(texts, pa.string())).to_pylist()]
        assert found == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": "ka lo mi tu ra".split(), "bb": "sch ein ung ver ach".split()}
    made = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(4, 60)))
    rows = [(k, made(lang), lang) for k in range(400) for lang in [("aa", "bb")[k % 2]]] + [(900, None, "aa"), (901, "12 !", "bb"), (902, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tagger = language_id.learn_languages(frame.where("doc_id < 300"))
    found = {r["doc_id"]: r for r in language_id.identify_languages(frame, tagger).collect()}
    assert sum(found[k]["lang_pred"] == rows[k][2] for k in range(300, 400)) >= 98
    assert [found[k]["lang_pred"] for k in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_main_text_of_pages_in_other_names(spark):
    text = "The ship left the land in a storm and came to the river. " * 3
    page = (
        "<html><head><title>no</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        f"<main><h1>A &amp; B</h1><p>{text}<b>bold</b>\n text<p>{text}<script>'</p>'</script></main>"
        "<div id=comments><p>Nice ship, I came to the land too</p></div><footer>&copy; all</footer></body></html>"
    )
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<p>< <a"), (5, page[:260])], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(frame, html_text.learn_blocks(frame)).collect()}
    assert found[1] == f"A & B\n\n{text}bold text\n\n{text}".strip()
    assert found[2] == found[3] == ""


def test_blocks_of_odd_markup():
    found = {
        "<p title=don't>Hello world's end</p>": ["Hello world's end"],
        "<p title='a > b' data-id=x>c</p>": ["c"],
        "<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be <svg><title>i</title></svg>so</p>": ["Let x=2 be so"],
        "<p>a <my-icon class=i></my-icon>b<svg/> c<br>d<div>e": ["a b c d", "e"],
        "<!-->a<!-- b --> c < 3 </ d": ["a c < 3 </ d"],
        "a<title>b": ["ab"],
        "a<script>b<p>c": ["a"],
    }
    assert {page: [text for _, text in html_text.blocks(page)] for page in found} == found


def test_containers_with_unlisted_names(spark):
    """Pages made up for this test: half have their menu, advert and comments in containers that no list names."""
    rng = random.Random(4)
    words = lambda low, high: " ".join(rng.choices(WORDS, k=rng.randrange(low, high)))
    pages, articles = [], []
    for k in range(60):
        article = [words(2, 9), *(words(20, 90) for _ in range(rng.randrange(2, 9)))]
        menu, advert, comments, legal = ["zq", "q7", "vv", "kk"] if k % 2 else ["nav", "advert", "comments", "footer"]
        parts = [(menu, [words(1, 3) for _ in range(5)]), (advert, [words(3, 9)]), (None, article)]
        parts += [(comments, [words(3, 30) for _ in range(3)]), (legal, [words(2, 12)])]
        made = ["".join(f"<p>{text}</p>" for text in texts) for _, texts in parts]
        named = [f"<div class={name}>{text}</div>" if name else f"<article>{text}</article>" for (name, _), text in zip(parts, made, strict=True)]
        pages.append((k, f"<body>{''.join(named)}</body>"))
        articles.append("\n\n".join(article))
    frame = spark.createDataFrame(pages, "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(frame, html_text.learn_blocks(frame)).collect()}
    assert sum(found[k] == articles[k] for k in range(60)) >= 58


def test_no_two_container_names_share_weights():
    others = "html body div ul ol table tbody blockquote pre h1 h2 h3 figure output wp block markdown js".split()
    names = {"", *html_text.CONTENT, *html_text.AROUND, *html_text.REPEATED, *others}
    assert len({html_text.name_row(name) for name in names}) == len(names)


def test_long_pages_are_read_as_a_whole():
    """A labeller that keeps all blocks from the first one in an element ``start`` on."""
    size = html_text.HIDDEN
    table = np.zeros((html_text.PATH + html_text.WORDS + 2, 8 * size), np.float32)
    table[html_text.name_row("")] = np.tile(np.repeat([-20, 20, 20, 0], size), 2)
    table[html_text.name_row("start")] = np.tile(np.repeat([40, 0, 0, 5], size), 2)
    out = np.zeros(2 * size + 1, np.float32)
    out[0], out[-1] = 10, -5
    labeller = html_text.BlockLabeller([table, *np.zeros((2, size, 4 * size), np.float32), out])
    texts = [f"x{k}" for k in range(1000)]
    page = "<p>before</p><div class=start>first</div>" + "".join(f"<p>{text}</p>" for text in texts)
    assert labeller.extract([None, page, "", "<p>a"]) == ["", "\n\n".join(["first", *texts]), "", ""]
    assert labeller.extract([None]) == [""]


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert golay_dedup.near_duplicates(empty).count() == 0
    assert suffix_array_dedup.drop_repeated_strings(empty).count() == 0
    assert automaton_dedup.drop_copied_passages(empty).count() == 0
    assert decontamination.find_benchmark_passages(docs, items).count() == 0
    assert inner_products.top_inner_products(vectors, F.lit(True)).count() == 0
    assert language_id.identify_languages(docs, language_id.learn_languages(empty.withColumn("lang", F.lit("x")))).count() == docs.count()


def test_digest_of_nothing_is_that_of_an_empty_text():
    assert hashlib.sha256(suffix_array_dedup.text_bytes(None).tobytes()).hexdigest().startswith("e3b0c442")
