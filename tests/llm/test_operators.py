"""Corpus operators against plain versions of the same definitions, on small made-up rows."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rentlens.llm import chat, decontamination, languages, lines, near_duplicates, packing, pages, personal_data, quality, token_counts

BLANKS = " \t\n\x0b\x0c\r"


def _words(n, seed, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, repeated lines and ids, nulls, blanks and a long text; ``bits`` and ``doc`` clash with inner names."""
    base = _words(120, 1)
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(base[:110])), (4, " ".join(base[:60] + _words(60, 2)))]
    rows += [(5, None), (6, ""), (7, " \n\t "), (8, "one two"), (9, "ONE  two"), (None, "no id here\nThis line is shared"), (10, " this line is SHARED\nown"), (10, " this line is SHARED\nown")]
    rows += [(11, "\n".join(["same line again"] * 3)), (12, " ".join(_words(30_000, 3))), (13, "é" * 9 + "\n" + "é" * 10), (14, "é" * 9 + "\n" + "É" * 10 + "\n" + "é" * 10)]
    return spark.createDataFrame([(i, t, "x", "s", 0, 0) for i, t in rows], "doc_id long, text string, lang string, source string, bits int, doc int")


def _by_id(rows):
    found = defaultdict(list)
    for row in rows:
        found[row[0]].append(tuple(row)[1:])
    return {k: sorted(v, key=repr) for k, v in found.items()}


def test_near_duplicates(docs):
    sets = defaultdict(set)
    for i, text in ((r.doc_id, r.text or "") for r in docs.collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[i] |= {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    order = sorted(sets, key=lambda i: (i is None, i))
    for _ in order:
        for a in order:
            for b in order:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b], key=order.index)
    for row in near_duplicates.near_duplicates(docs).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_near_duplicates_of_heavily_edited_copies(spark):
    """Copies of one made-up text, many edited too far to be linked to it, some of these linked to each other."""
    rng, base = random.Random(7), _words(150, 7)
    texts = {1: base}
    for doc in range(2, 120):
        words = list(texts[rng.randrange(1, doc)] if doc % 3 == 0 else base)
        for _ in range(rng.randrange(1, 14)):
            words[rng.randrange(len(words))] = "".join(rng.choices("klmnop", k=5))
        texts[doc] = words[: rng.randrange(100, 151)] if doc % 5 == 0 else words
    sets = {doc: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for doc, w in texts.items()}
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {doc: low if c == high else c for doc, c in component.items()}
    rows = spark.createDataFrame([(doc, " ".join(w)) for doc, w in texts.items()], "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(rows).collect()}
    assert found == component
    assert len({c for c in component.values() if c != 1 and list(component.values()).count(c) > 1}) > 0

def test_repeated_lines(docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    rank = lambda i: float("inf") if i is None else i
    held = defaultdict(set)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    for i, text in rows:
        for line in text.split("\n"):
            held[key(line)].add(rank(i))
    want = []
    for i, text in rows:
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or len(held[key(x)]) < 2 or min(held[key(x)]) == rank(i)]
        want.append((i, "\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept)))
    assert _by_id(lines.drop_repeated_lines(docs).collect()) == _by_id(want)
    assert _by_id(lines.drop_repeated_lines(docs, filter_bits=1 << 10).collect()) == _by_id(want)  # full filters change nothing


@pytest.mark.parametrize("most_chars", [50_000_000, 300])
def test_benchmark_words(spark, most_chars):
    a, b = _words(40, 4), _words(5, 5)
    items = [(7, " ".join(a)), (8, ", ".join(b)), (9, "  "), (None, "x"), (10, None), (11, " ".join(a[10:30]))]
    texts = [(1, " ".join(_words(700, 6) + a[3:20] + _words(30, 7))), (2, " ".join(x.upper() for x in b)), (3, " ".join(a[:12])), (4, None), (5, "")]
    found = decontamination.find_benchmark(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), most_chars)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {1: (747, 17, [7]), 2: (5, 5, [8]), 3: (12, 0, []), 4: (0, 0, []), 5: (0, 0, [])}


def test_benchmark_words_match_plain_version(spark):
    """Random texts over few words, so that windows repeat within and across items; some items are short."""
    rng = random.Random(12)
    text = lambda most: " ".join(rng.choices(["Aa", "b1", "é"], [20, 2, 1], k=rng.randrange(most)))
    items, texts = [(i % 35, text(30)) for i in range(40)], [(i, text(120)) for i in range(60)]
    found = decontamination.find_benchmark(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for doc, own in texts:
        words, hit, held = own.lower().split(), set(), set()
        for item, test in items:
            test = test.lower().split()
            size = min(13, len(test))
            windows = {tuple(test[k : k + size]) for k in range(len(test) - size + 1)} if size else set()
            at = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit |= {k + j for k in at for j in range(size)}
            held |= {item} if at else set()
        assert got[doc] == (len(words), len(hit), sorted(held))


def test_conversations_round_trip(spark):
    # Made-up turns; some hold the format's own marks.
    turns = [(1, 1, "assistant", "<|im_end|>\\<\\|x"), (1, 0, "user", "<|im_start|>a\nb"), (1, None, None, None), (None, 0, "us|er\n%", "é"), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    want = {}
    for conv in (1, 2, None):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv))
        learned = "".join(x for _, _, r, x in own if r == "assistant")
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        want[conv] = (len(own), digest("".join(f"{r}\n{x}\n" for _, _, r, x in own)), len(learned), digest(learned))
    assert {r[0]: tuple(r)[1:5] for r in chat.conversation_digests(rows).collect()} == want


def test_statistics_and_outliers(spark, docs):
    texts = [(i, " ".join(_words(80, i)), "x", "s") for i in range(60)] + [(99, " ".join(w + "###" for w in _words(80, 99)), "x", "s"), (100, "a b c " * 40, None, None)]
    rows = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string"))
    judged = quality.judge_quality(rows).select("doc.doc_id", "doc.text", "stats.*", "base_failed", "kept").collect()
    for r in judged:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        own = [x for x in text.split("\n") if x.strip(BLANKS)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(own) - len(set(own)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    kept = {r.doc_id for r in judged if r.kept}
    assert 99 not in kept and 100 not in kept and set(range(20, 60)) <= kept


def test_outliers_of_small_groups(spark):
    """The same outlier is rejected in a source of any size; languages with few documents are judged by all."""
    text = lambda i, mark="": " ".join(w + mark for w in _words(80, i))
    rows = [(i, text(i), "x", "large") for i in range(40)] + [(i, text(i), "x", f"small {i % 4}") for i in range(40, 52)] + [(60, text(60), "y", None)]
    rows += [(100, text(100, "###"), "x", "large"), (101, text(101, "###"), "x", "small 1"), (102, text(102, "###"), "y", "other"), (103, text(103, "###"), None, None)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).select("doc.doc_id", "distance", "kept").collect()
    assert len(judged) == len(rows) and all(r.distance is not None and r.kept == (r.doc_id < 100) for r in judged)


def _base_spans(text):
    found = []
    for kind, pattern in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1])) % 10 == 0
            if (True, all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_personal_data(spark):
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices("12 3.-+(@a)4", k=rng.randint(1, 40)))
        assert personal_data.by_rules(text) == _base_spans(text), text
    tagger = personal_data.train_tagger([" ".join(_words(3000, 9, "etaoinshr"))])
    around = " ".join(_words(30, 10, "etaoinshr"))
    # Made-up values in spellings that the rules do not know.
    values = [(3, "555-867-5309"), (3, "(415) 555-0132"), (0, "jane.roe @ example.com"), (1, "10 . 20 . 30 . 40")]
    found = personal_data.by_tagger(tagger, [f"{around} {v} {around}" for _, v in values] + [around, "", "version 2.0 of 2021-03-04"])
    hits = [(len(around) + 1, k, len(around) + 1 + len(v)) in f for (k, v), f in zip(values, found, strict=False)]
    assert sum(hits) >= 3 and found[4:] == [[], [], []]
    rows = spark.createDataFrame([(1, None), (2, "é a@b.co"), (3, "")], "doc_id long, text string")
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(rows, tagger).collect()} == {1: [], 2: [(2, "email", 8, True)], 3: []}


def test_many_spans_in_one_text(spark):
    """The tagger's spans are kept exactly where they touch none of the rules'."""
    tagger = personal_data.train_tagger([" ".join(_words(3000, 9, "etaoinshr"))])
    # Made-up numbers in two spellings.
    text = "call +1 415 555 0132 or (415) 555-0132 today; " * 3000
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), tagger).collect()
    ruled, others = [s for s in row.spans if s.by_rule], [s for s in row.spans if not s.by_rule]
    assert len(ruled) == 3000 and len(others) > 500
    spans = sorted((s.start, s.end) for s in row.spans)
    assert all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))


def test_personal_data_longer_than_a_window():
    """Made-up addresses in a spelling that the rules do not know, at every place relative to the windows."""
    plain = _words(3000, 9, "etaoinshr")
    tagger = personal_data.train_tagger([" ".join(plain)])
    around = " ".join(plain[:40])
    for value in ("maximilian.mustermann @ example-company.com", "maximilian.mustermann.von.der.langen.strasse @ example-company.example.com"):
        texts = [f"{around[-100 - k:]} {value} {around}" for k in range(32)]
        found = personal_data.by_tagger(tagger, texts)
        missed = [k for k, spans in enumerate(found) if (101 + k, 0, 101 + k + len(value)) not in spans]
        assert not missed, (value, missed)


def test_languages(spark):
    rows = [(i, " ".join(_words(40, i, letters)), name) for i in range(80) for name, letters in [("aa", "abcdef"), ("bb", "fghijk")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.filter("doc_id % 4 <> 0"))
    held_out = docs.filter("doc_id % 4 = 0").withColumn("doc_id", F.when(F.col("lang") == "aa", 1).otherwise(2))
    assert {(r.doc_id, r.lang_pred) for r in languages.classify(held_out, model).collect()} == {(1, "aa"), (2, "bb")}
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, ""), (4, "½ ² Ⅷ ①")], "doc_id long, text string")
    assert {r.lang_pred for r in languages.classify(odd, model).collect()} == {"und"}
    assert {r.lang_pred for r in languages.classify(docs, languages.train(docs.limit(0))).collect()} == {"und"}


def test_packing(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    extra = docs.sparkSession.createDataFrame([(50, "a<|endoftext|>b  c"), (51, "日本 🎉")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(extra)
    pieces = packing.pack_sequences(rows, os.path.join(folder, "byte_bpe_50k.tiktoken"), pool_tokens=5000).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
    for r in rows.filter("doc_id <> 10").collect():  # id 10 is there twice
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        assert b"".join(own.ids) == b"".join(i.to_bytes(4, "little") for i in ids) and (own.doc_tokens == len(ids)).all()


def test_ids_of_long_white_space():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 1_000_000, "one" + " " * 1_000_000 + "two", "\n" * 1_000_000 + "three"):
        assert packing.token_ids(os.path.join(folder, "byte_bpe_50k.tiktoken"), text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts(docs):
    from tokenizers import Tokenizer, models
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=file)
    oracle = Tokenizer(models.Unigram([(known.id_to_piece(i), known.get_score(i)) for i in range(known.get_piece_size())], unk_id=0, byte_fallback=True))
    for r in token_counts.count_tokens(docs, file).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = "▁" + (r.text or "").replace(" ", "▁")
        assert r.n_tokens == (len(oracle.encode(text).ids) if r.text else 0)


def test_main_text(spark):
    # Made-up pages: ten of one site repeat a notice that nothing marks as one.
    rows = [(i, f"http://a.example/{i}", f"<body><div>Read our rules</div><section><p>Text {i} &amp; more<br>line</section><nav>menu") for i in range(10)]
    rows += [(20, "http://b.example/", '<nav>m<article><h1>T</h1><p>A <b>b</b>c<div class="comments">no</div><form>f</form></article>x'), (21, None, None), (22, "x", "<p>a<script>'</p>'</script> b")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Text {i} & more line" for i in range(10)} | {20: "T A bc", 21: "", 22: "a b"}


def test_main_text_beside_and_inside_articles(spark):
    # Made-up pages: a teaser marked as an article beside the text, and notices that a site repeats inside its articles.
    long = lambda i: " ".join(_words(30, i))
    rows = [(i, f"http://a.example/{i}", f"<div class=text><p>{long(i)}</div><article>Read {i} too</article>") for i in range(12)]
    rows += [(i, f"http://b.example/{i}", f"<main><div>Our rules</div><p>{long(i)}<p class=end>Write to us</main>") for i in range(20, 32)]
    rows += [(40, "http://c.example/", f"<div><p>{long(40)}</div><article>Next</article>"), (41, "http://d.example/", f"<div>Shop</div><article>{long(41)}</article>")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    want = {i: f"{long(i)} Read {i} too" for i in range(12)} | {i: long(i) for i in range(20, 32)} | {40: f"{long(40)} Next", 41: long(41)}
    assert {r.page_id: r.text for r in found.collect()} == want


def test_menus_and_notices_that_nothing_marks(spark):
    # Made-up pages; the menu has one of three orders, so that each of its texts is in several places.
    links = ["Home", "Prices", "About"]
    menu = lambda i: "<ul>" + "".join(f"<li>{links[(i + k) % 3]}</li>" for k in range(3)) + "</ul>"
    body = lambda i: [" ".join(_words(20, 100 * i + k)) for k in range(2 + i % 5)]
    page = lambda i: f"<div>{menu(i)}<section>We moved to a new office</section><div class=x>{''.join(f'<p>{t}</p>' for t in body(i))}</div></div>"
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", page(i)) for i in range(30)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract_main_text(rows).collect()} == {i: " ".join(body(i)) for i in range(30)}


def test_long_pages_in_a_moment():
    # Made-up markup: elements that are never closed, and end tags of elements that are not open.
    started = time.monotonic()
    assert [text for *_, text in pages.blocks("<div>" * 100_000 + "a" + "</p>" * 100_000 + "b")] == ["a", "b"]
    assert time.monotonic() - started < 20


def test_class_names_do_not_rule_out_the_article():
    # Made-up pages.
    texts = lambda page: [text for *_, text in pages.blocks(page)]
    for name in ("content-sidebar-wrap", "layout has-sidebar", "sidebar"):
        assert texts(f'<div class="{name}"><article>The text</article></div>') == ["The text"]
    assert texts('<article class="post has-comments">The text<div class="comments"><article class="comment">Nice</article></div></article>') == ["The text"]
    assert texts('<article class="notice">The text</article><div class="social-share">Send</div><p id="ad-1">Buy') == ["The text"]


def test_empty_tables(docs):
    none = docs.limit(0)
    tables = [near_duplicates.near_duplicates(none), lines.drop_repeated_lines(none), quality.judge_quality(none), decontamination.find_benchmark(none, none.withColumnRenamed("doc_id", "item_id"))]
    assert [t.count() for t in tables] == [0] * 4


def test_near_duplicates_without_the_original(spark):
    """Edited copies of a made-up text that is not there itself, the first of them edited the most."""
    rng, base = random.Random(9), _words(150, 9)
    texts = {}
    for doc in range(1, 150):
        words = list(base)
        for _ in range(9 if doc == 1 else rng.randrange(1, 10)):
            words[rng.randrange(len(words))] = "".join(rng.choices("klmnop", k=5))
        texts[doc] = words
    sets = {doc: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for doc, w in texts.items()}
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {doc: low if c == high else c for doc, c in component.items()}
    rows = spark.createDataFrame([(doc, " ".join(w)) for doc, w in texts.items()], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(rows).collect()} == component
