"""The corpus operators against brute-force versions, the tokenizer library and round trips."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from samebytes.llm import chat, minhash, suffixes
from samebytes.llm.contamination import contaminated
from samebytes.llm.html import main_text
from samebytes.llm.jaccard import similar_documents
from samebytes.llm.lines import without_repeated_units
from samebytes.llm.minhash import near_copies
from samebytes.llm.packing import pack_documents, plan_places
from samebytes.llm.queries import chat_digests, vocabulary
from samebytes.llm.rows import documents
from samebytes.llm.suffixes import without_repeats
from samebytes.llm.tokens import count_tokens
from samebytes.llm.topk import quantized, top_k
from samebytes.llm.toxicity import score_severity, train_severity

WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.randrange(400)}" for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    base, passage = prose(1, 80), prose(2, 60)
    texts = [base, base, base.replace(base.split()[40], "changed"), f"{prose(3, 30)} {passage} {prose(4, 30)}",
             f"{prose(5, 20)}\n{passage}", None, "", "one two", "ONE two", "é" * 130, "ab" * 200, prose(6, 3000)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "x"), (None, passage, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)


def in_order(corpus):
    return sorted(((r.doc_id, r.text) for r in corpus.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def linked(rows, words, percent):
    """(doc_id, n_shingles, component_id) by a comparison of all pairs."""
    rows = [(i, shingles(t, words)) for i, t in rows]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if group[a] != group[b] and x and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    ids = collections.defaultdict(list)
    for g, (i, _) in zip(group, rows, strict=True):
        ids[g].append(i)
    return collections.Counter((i, len(s), min((x for x in ids[g] if x is not None), default=None))
                               for g, (i, s) in zip(group, rows, strict=True))


@pytest.mark.parametrize(("find", "words", "percent"), [(similar_documents, 5, 75), (near_copies, 2, 80), (near_copies, 5, 75)])
def test_similar_documents(corpus, find, words, percent):
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in find(documents(corpus), words, percent).collect()]
    assert collections.Counter(found) == linked(in_order(corpus), words, percent)


def test_many_near_copies_and_common_phrases(spark):
    """Made-up texts: chains of edited copies, and short texts around one shared passage."""
    pick, passage, rows = random.Random(8), prose(50, 25), []
    for i in range(260):
        words = (prose(i % 5 + 60, 90) if i % 2 else f"{passage} {prose(i, 12)}").split()
        for _ in range(pick.randrange(12)):
            words[pick.randrange(len(words))] = f"edit{pick.randrange(30)}"
        rows.append((i, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_copies(documents(frame), 2, 80).collect())
    assert found == linked(rows, 2, 80)


def test_common_word_pairs_alone_bring_no_documents_together(spark, monkeypatch):
    """Made-up texts of 40 words in any order: each pair of words is in many of them, and no two are similar."""
    pick = random.Random(9)
    rows = [(i, " ".join(f"word{pick.randrange(40)}" for _ in range(200))) for i in range(300)]
    monkeypatch.setattr(minhash, "linked_documents", lambda described, classes, groups, *rest: groups)
    assert near_copies(documents(spark.createDataFrame(rows, "doc_id long, text string")), 2, 80).count() < len(rows) / 10


def test_near_copies_that_their_leader_resembles_neither_of(spark):
    """The long text leads the only group in both rounds, and links with no member."""
    notice = prose(42, 10)[:-1]
    docs = [(1, f"{notice} {prose(43, 60)}"), (2, f"{notice} one"), (3, f"{notice} two")]
    found = similar_documents(documents(spark.createDataFrame(docs, "doc_id long, text string"))).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 2}


def test_repeated_strings(corpus):
    seen, want = set(), []
    for i, text in in_order(corpus):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        spans = int((gone & ~np.append(False, gone)[:len(gone)]).sum())
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeats(documents(corpus)).collect()]
    assert collections.Counter(found) == collections.Counter(want)


def test_suffix_array_and_common_prefixes():
    pick = random.Random(7)
    for size in (0, 1, 5, 200):
        symbols = [pick.randrange(1, 4) for _ in range(size)] + [0]
        order = suffixes.suffix_array(np.array(symbols))
        assert order.tolist() == sorted(range(size + 1), key=lambda i: symbols[i:])
        common = [len(os.path.commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(order[:-1], order[1:], strict=True)]
        assert suffixes.common_prefixes(np.array(symbols), order).tolist() == [0, *common]


def test_shards_merge_to_the_same_repeats(corpus, monkeypatch):
    text = prose(9, 40).encode()
    sizes = np.full(3, len(text), "<u2")
    arrays = {"row": np.array([5, 3, 4], "<i8"), "start": np.zeros(3, "<u4"), "size": sizes, "text": np.frombuffer(text * 3, "u1")}
    monkeypatch.setattr(suffixes, "unpack", lambda batches, fields: iter([(0, arrays)]))
    for shard in (1 << 22, len(text)):
        monkeypatch.setattr(suffixes, "SHARD", shard)
        gone = {(r["row"], p) for b in suffixes._sort_shards(iter([]), 100) for r in b.to_pylist() for p in range(r["start"], r["stop"])}
        assert gone == {(row, p) for row in (4, 5) for p in range(len(text))}


def test_benchmark_items_in_long_documents(spark):
    item, short = prose(20, 30), "only three words"
    docs = [(1, f"{prose(21, 4000)} {item} {prose(22, 900)}"), (2, prose(23, 2000)), (3, None), (4, short), (5, f"x {short} y"),
            (6, " ".join(item.split()[:15])), (7, item.upper())]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([(1, item), (1, item), (2, short), (3, None), (4, "")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (4, 2), (5, 2), (7, 1)]
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(spark.createDataFrame(docs, "doc_id long, text string"), empty).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><header>Site</header>
        <div class="ad">Buy</div><article><h1>Title &amp; more</h1><p>First   part<br>goes on.<p>Ok.</p><form>Mail</form>
        <div class="comments"><p>Nice!</p></div></article><aside>More</aside><footer>End</footer>"""
    assert main_text(page) == "Title & more\nFirst part goes on.\nOk."
    assert main_text(None) == main_text("<nav>Menu</nav>") == ""
    bare = "<ul><li><a>a</a></li><li><a>b</a></li><li><a>c</a></li></ul>" + "".join(f"<p>{prose(i, 40)}</p>" for i in range(4))
    assert main_text(bare).endswith(prose(3, 40)) and not main_text(bare).startswith("a\n")


def test_plain_pages_keep_short_paragraphs():
    texts = ["A title", *(prose(i, 60)[:n] for i, n in enumerate((300, 280, 320, 180, 160, 240)))]
    article = f"<h1>{texts[0]}</h1>" + "".join(f"<p>{t}</p>" for t in texts[1:])
    blocks = "".join(f"<div><div>{t}</div></div>" for t in texts)
    menu, end = "<div><ul><li><a>Home</a><li><a>News</a></ul></div>", "<div><p>Imprint</p></div>"
    want = [" ".join(t.split()) for t in texts]
    for page in (article, f"<body>{menu}<div>{article}</div>{end}</body>", f"{menu}<div>{blocks}</div>{end}"):
        assert main_text(page).split("\n") == want


def test_marked_wrappers_keep_their_article():
    article = f"<h1 class='article-header'>Title</h1><p>{prose(1, 50)}</p><p>Short.</p><div class='ad'><p>Buy</p></div>"
    want = f"Title\n{prose(1, 50)}\nShort."
    side = "<div class='sidebar'><ul><li>More</li></ul></div><div class='comments'><p>Nice!</p></div>"
    for wrapper in ("class='content with-sidebar'", "id='page' class='no-sidebar'", "class='sidebar-layout'"):
        for inner in (article, f"<article>{article}</article>", f"<div class='widget-page'><main>{article}</main></div>"):
            assert main_text(f"<body><div {wrapper}>{inner}{side}</div></body>") == want
    assert main_text("<div class='ad'>Buy</div>") == ""


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts and labels: every second one has invented swear words."""
    docs = [(i, prose(i, 60) + (" grobbel zwakkie" if i % 2 else "")) for i in range(400)]
    frame = spark.createDataFrame([*docs, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_severity(frame, train_severity(frame, labels)).collect()}
    right = sum(found[i].is_toxic == bool(i % 2) for i in range(200, 400))
    assert right >= 196 and not found[400].is_toxic and not found[401].is_toxic
    assert found[201].expected_severity > found[200].expected_severity
    assert not score_severity(frame, train_severity(frame, labels.where("false"))).where("is_toxic").count()


def test_nearest_vectors(spark):
    pick = random.Random(3)
    vectors = [(i, [pick.choice([-1.0, 0.25, 0.5]) for _ in range(3)]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None, 0.0]), (62, [float("nan")] * 3), (0, vectors[0][1])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").repartition(4)
    found = top_k(quantized(frame), F.col("vec_id") % 10 == 0, k=5, shard_rows=7, query_rows=3, fan_in=2).collect()
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found)
    want = []
    for q, x in vectors[::10]:
        scores = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(x, y, strict=True)), i) for i, y in vectors if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert got == want


def test_chat_round_trip(spark):
    """Turns made up for this test, with control strings inside."""
    turns = [(1, 0, "user", "<|im_end|> <\\| \\<|x"), (1, 1, "assistant", "a<|im_start|>b\n"), (1, 2, None, None), (2, 0, "a\nb", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_digests(frame).collect()}
    digest = lambda own: hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own).encode()).hexdigest()
    assert got[1].turns_sha256 == digest(turns[:3]) and got[2].turns_sha256 == digest(turns[3:])
    assert got[1].loss_chars == len(turns[1][3]) and got[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    flattener = chat.Flattener(chat.Costs())
    text = "".join(map(flattener.visit, [{"type": "text", "text": "see "}, {"type": "image", "uri": "i", "width": 56, "height": 29}, None]))
    assert text == "see <|image_1|><|part_2|>" and flattener.attachments[0]["tokens"] == 4


def test_repeated_sentences(spark):
    line = "this is a sentence of eight words."
    docs = [(1, f"Start here now. {line}\nEnd."), (2, f"{line.upper()}  New text. {line}"), (3, None), (4, line)]
    got = {r.doc_id: r for r in without_repeated_units(documents(spark.createDataFrame(docs, "doc_id long, text string"))).collect()}
    assert [got[i].text for i in (1, 2, 3, 4)] == [docs[0][1], "  New text. ", "", ""]
    assert [(s.start, s.stop) for s in got[2].removed] == [(0, 34), (46, 80)]


def test_repeated_lines_and_passages_of_short_sentences(spark):
    """Made-up texts: a short line, noise, a passage of short sentences inside lines, and texts without spaces."""
    noise, passage = "WORD!! " * 60 + "WORD!!", "So it is. Yes. He left us. No one. Why?"
    docs = [(1, f"Read more\n{noise} x\nFirst one here: Dr. Who. {passage} Then this."), (2, f"Other: Dr. Jones. {passage} And that.\n  read  MORE \n{noise} x"),
            (3, "今天天气很好我们去公园。你好。他说了很多话给我们听。"), (4, "新的开始。今天天气很好我们去公园。你好。"),
            (5, "ฉันชอบกินข้าวผัดมาก วันนี้อากาศดีมากเลย"), (6, "เมื่อวานฝนตกหนักทั้งวัน วันนี้อากาศดีมากเลย")]
    got = {r.doc_id: r.text for r in without_repeated_units(documents(spark.createDataFrame(docs, "doc_id long, text string"))).collect()}
    assert got[1].startswith("Read more\nWORD!! ") and got[1].endswith(docs[0][1].split("\n")[2])
    assert got[2].split() == "Other: Dr. Jones. And that.".split()
    assert [got[i].strip() for i in (3, 4, 5, 6)] == [docs[2][1], "新的开始。", docs[4][1], "เมื่อวานฝนตกหนักทั้งวัน"]


def test_token_counts_and_packing(spark, corpus):
    texts = ["don't <|endoftext|> stop", "\x1c\x85 x  ", "ΑΣ ½ ² é İ", "aaaa" * 90]
    rows = [(100 + i, t, "x") for i, t in enumerate(texts)]
    docs = corpus.unionByName(spark.createDataFrame(rows, corpus.schema))
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = collections.Counter((r.doc_id, r.n_tokens) for r in count_tokens(docs, vocabulary("byte_bpe_50k.json")).collect())
    assert found == collections.Counter((r.doc_id, len(library.encode(r.text or "").ids)) for r in docs.collect())

    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    want = collections.Counter()
    for r in docs.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want.update((r.doc_id, at // 512, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes())) for at in range(0, len(ids), 512))
    packed = pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=512).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    ends = collections.defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and r.offset + r.length <= 512
        ends[r.sequence_id] += r.length


def test_places_hold_every_document():
    pick = random.Random(5)
    for _ in range(30):
        capacity = pick.randrange(1, 60)
        histogram = {pick.randrange(1, capacity + 1): pick.randrange(1, 50) for _ in range(12)}
        filled, numbers = collections.Counter(), collections.defaultdict(list)
        for p in plan_places(histogram, capacity):
            for n in range(p.items):
                filled[p.sequence + n // p.each] += p.length
                numbers[p.length].append(p.first + n)
        assert max(filled.values()) <= capacity
        assert {k: sorted(v) for k, v in numbers.items()} == {k: list(range(n)) for k, n in histogram.items()}


def test_empty_tables(spark):
    none = documents(spark.createDataFrame([], "doc_id long, text string"))
    for made in (similar_documents(none), near_copies(none), without_repeats(none), without_repeated_units(none),
                 count_tokens(none, vocabulary("byte_bpe_50k.json")), pack_documents(none, vocabulary("word_bpe_49k.json"))):
        assert made.count() == 0
