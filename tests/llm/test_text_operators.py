"""The text operators on small rows made up for the tests, against plain definitions."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tokenizers
import xxhash

import corpus_pipeline
from citylink.llm import bpe, html_text, language, line_dedup, packing, quality, simhash, spot_signatures, toxicity, vector_search

ODD = [None, "", " ", "\n\n", "a", "word " * 3000, "x" * 5000, "The cat sat on the mat.\nThe dog saw it.", "Ünï 漢字 🙂 ²", "<|endoftext|> 12's  end "]
# Another reading order, a repeated row, and columns whose names the operators use themselves.
SCHEMA = "text string, doc_id long, lang string, fp string, found string, score string, lines int"


def frame(spark, texts, langs=None):
    rows = [(t, i, (langs or {}).get(i), "x", "y", "z", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def path():
    return bpe.tokenizer_file()


@pytest.fixture(scope="module")
def reference(path):
    return tokenizers.Tokenizer.from_file(path)


def test_encoder_equals_the_library_on_random_and_long_texts(path, reference):
    encoder = bpe.load_encoder(path)
    draw = random.Random(3)
    parts = ["a", "th", "=", " ", "  ", "\n", "\t", "é", "'s", "<|endoftext|>", "²", "\xa0", "\x1c", "漢", "🙂", "ab" * 400, "=" * 901, " " * 700, "e"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 10))) for _ in range(3000)]
    texts += ["".join(draw.choices("etaoinshrdlu", k=4000)) for _ in range(20)]
    for text in texts:
        assert encoder.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_digests_and_round_trip(spark, path, reference):
    docs = frame(spark, ODD)
    rows = {r.doc_id: r for r in bpe.token_digests(docs, path).collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()}
    for i, text in enumerate(ODD):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert decoded[i] == (text or "")


def test_decoder_replaces_broken_characters(path):
    decoder = bpe.Decoder(bpe.load_encoder(path).rules)
    ids = bpe.load_encoder(path).encode("é").tolist() + [bpe.load_encoder(path).rules.byte_ids[0xE2]]
    assert "".join(decoder.stream([[i] for i in ids])) == "é\N{REPLACEMENT CHARACTER}"


def test_packing_keeps_every_token_once(spark, path, reference):
    texts = ODD + [f"number {i} " * (i * 7 % 90) for i in range(200)]
    rows = packing.pack_documents(frame(spark, texts).coalesce(1), path, with_tokens=True).collect()
    docs, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert len(docs.setdefault(r.doc_id, [])) == r.start and len(r.tokens) == r.length
        assert zlib.crc32(np.array(r.tokens, "<u4").tobytes()) == r.ids_crc32
        docs[r.doc_id] += r.tokens
    for i, text in enumerate(texts):
        assert docs[i] == reference.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT]
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == packing.CAPACITY or n & (n - 1) == 0 for n in sequences.values())


def test_packing_takes_endless_white_space(spark, path, reference):
    text = "start" + " " * 1_500_000 + "end<|endoftext|>\n"
    rows = packing.pack_documents(frame(spark, [text, "a"]), path, with_tokens=True).where("doc_id = 0").orderBy("start").collect()
    assert [t for r in rows for t in r.tokens] == reference.encode(text, add_special_tokens=False).ids + [packing.END_OF_TEXT]


def test_packing_spreads_attention_cost():
    pieces = packing.assign([1500, 1500, 20, 20, 500, 500, 28, 28])
    share = {}
    for _, _, length, sequence, _ in pieces:
        share[sequence] = share.get(sequence, 0) + packing.cost(length)
    assert len(share) == 2 and max(share.values()) == min(share.values())


def test_quality_rules_find_a_planted_difference(spark):
    draw = random.Random(5)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    texts = [words(40) if i % 3 else "### ".join(words(30).split()) for i in range(300)]
    docs = frame(spark, texts).selectExpr("*", "cast(doc_id % 3 != 0 as int) as quality")
    model = quality.fit(docs)
    rows = quality.with_quality(frame(spark, texts[:60] + ODD), model).collect()
    assert all((r.quality_score >= 0.7) == (r.doc_id % 3 != 0) for r in rows if r.doc_id < 60)
    assert len(rows) == 60 + len(ODD) and all(0 <= r.quality_score <= 1 for r in rows)
    assert [r.quality_score for r in quality.with_quality(docs.limit(1), quality.fit(docs.limit(0))).collect()] == [0.5]


def test_rules_of_a_printed_tree():
    tree = "DecisionTree\n  If (feature 1 <= 0.5)\n   If (feature 1 <= 0.2)\n    Predict: 0.0\n   Else (feature 1 > 0.2)\n    Predict: 1.0\n  Else (feature 1 > 0.5)\n   Predict: 1.0"
    assert quality.rules_of(tree) == {((1, "<=", 0.5),), ((1, "<=", 0.2),), ((1, "<=", 0.5), (1, ">", 0.2)), ((1, ">", 0.5),)}


def test_language(spark):
    known = {"en": "the weather is good today and we will go there with them ", "de": "das Wetter ist heute gut und wir gehen nicht dorthin "}
    langs = {i: ("en", "de")[i % 2] for i in range(20)}
    model = language.train(frame(spark, [known[langs[i]] * (1 + i % 3) for i in range(20)] + [None], langs))
    texts = ["we will go with the others", "wir gehen heute nicht", *ODD]
    rows = {r.doc_id: r for r in language.identify(frame(spark, texts), model).collect()}
    assert (rows[0].lang_pred, rows[1].lang_pred) == ("en", "de")
    assert all(rows[2 + ODD.index(t)].lang_pred == "und" for t in (None, "", " ", "\n\n"))
    alone = language.score_texts(model, [texts[0]])
    assert alone[1][0] == pytest.approx(rows[0].score)  # whatever texts it was scored with
    kept = {r.doc_id for r in language.keep_identified(frame(spark, texts), model).collect()}
    assert {0, 1} <= kept and not kept & {2, 3, 4, 5}
    assert language.train(frame(spark, ["a"])).languages == ["und"]


def test_long_text_scores_as_its_parts(monkeypatch):
    model = language.LanguageModel(["a", "b"], np.random.default_rng(1).normal(size=(language.BUCKETS, 2)).astype("f4"), np.zeros(2))
    texts = ["some text", "x" * 999, "more of it"]
    whole = language.score_texts(model, texts)
    monkeypatch.setattr(language, "STEP", 100)
    parts = language.score_texts(model, texts)
    assert whole[0] == parts[0] and whole[1] == pytest.approx(parts[1])


def plain_fingerprint(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode()).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, monkeypatch):
    texts = ODD + ["one two three four", "ONE two  three\tfour", "a", "b c"]
    rows = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert all(rows[i].fp % (1 << 64) == plain_fingerprint(t or "") for i, t in enumerate(texts))
    assert rows[len(ODD) + 1].component_id == len(ODD) and rows[len(ODD) + 2].component_id == ODD.index("a")
    assert {rows[i].component_id for i in range(4)} == {0}  # texts without words


def test_one_row_of_near_duplicates_stays(spark):
    rows = [(7, "one two three"), (7, "one two three"), (5, "ONE two three"), (None, "one two three"),
            (None, "a text without an id"), (None, "another that stands alone"), (9, "twice the same"), (9, "twice the same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "a text without an id"), (0, "another that stands alone"), (5, "ONE two three"), (9, "twice the same")]


def test_simhash_links_equal_brute_force(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:40]:  # chains of small steps
        for _ in range(5):
            p ^= (1 << draw.randrange(64)) | (1 << draw.randrange(64))
            prints.add(p)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    links = simhash.near_pairs(spark.createDataFrame([(signed(p),) for p in prints], "fp long"))
    found = {r.node % (1 << 64): r.root for r in simhash.components(links).collect()}
    groups = {}
    for p in prints:
        groups.setdefault(find(p), set()).add(p)
    for members in groups.values():
        assert {found.get(p, signed(p)) for p in members} == {min(map(signed, members))}


# Insults and the harmless phrase below are made up for the test.
def test_toxicity_learns_terms_and_exceptions(spark):
    draw = random.Random(1)
    filler = lambda: " ".join("".join(draw.choices("bcdfg", k=4)) for _ in range(60))
    texts = [filler() + (" you zonk " if i % 4 == 0 else " the zonk bird " if i % 4 == 1 else " ") + filler() for i in range(240)]
    labelled = frame(spark, texts).selectExpr("*", "cast(doc_id % 4 = 0 as int) as toxic")
    lexicon = toxicity.learn_lexicon(labelled)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, [
        f"{filler()} you z0nk {filler()}", f"{filler()} you ZОNK! {filler()}", f"{filler()} the zonk bird {filler()}", filler(), *ODD]), lexicon).collect()}
    assert score[0] > 0.7 and score[1] > 0.7 and score[2] < 0.7 and score[3] < 0.7
    assert all(score[4 + i] < 0.7 for i in range(len(ODD)))
    assert toxicity.learn_lexicon(labelled.limit(0)).weights == {}


# The insult is made up for the test.
@pytest.mark.parametrize("text", ["\u201czonk\u201d", "you\u2014zonk\u2026", "zo\u200bnk", "zo\u0336nk\u2019"])
def test_punctuation_beside_a_term_hides_nothing(text):
    automaton = toxicity.Lexicon({" zonk ": 3.0}).automaton()
    assert toxicity.strength(automaton, toxicity.fold(text)) > 0
    assert toxicity.fold("cafe\u0301 \u0939\u093f\u0928\u094d\u0926\u0940") == " caf\u00e9 \u0939\u093f\u0928\u094d\u0926\u0940 "


def test_main_text():
    page = """<html><body><div id="cookie-notice">We use cookies all the time, for everything.</div><header><a href=/>Site</a> The best</header>
        <div class="sidebar"><p>Long text in the sidebar that could look like an article, really.</p></div>
        <div id="content"><h1>Title</h1><p>First &amp; <b>bo</b>ld  text.</p><ul><li>one<li>two</ul><form><input name=q> Search</form><p>Short.</p></div>
        <section class="comments"><article><p>Great post, I liked it very much, thank you so much!</p></article></section>
        <footer>(c)</footer><script>if (a<b) "</p>"</script>"""
    assert html_text.main_text(page) == "Title First & bold text. one two Short."
    assert html_text.main_text("<nav>Home</nav><article><h1>A</h1><p><b>B<br><p>C</article><div>Stray</div>") == "A B C"
    assert html_text.main_text("") == "" and html_text.main_text("<nav>Home") == ""


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><main><p>{}</p></main><aside>Links</aside></div>',
    '<div class="layout has-comments"><article><p>{}</p></article></div>',
    '<div class="site sticky-header"><article><p>{}</p></article><div class="comments"><article><p>Nice!</p></article></div></div>',
    '<div class="site sticky-header"><div class="post-content"><p>{}</p></div></div><div class="cookie-notice"><div class="content">Cookies</div></div>',
    '<article><p>{}</p></article><div class="related-posts"><article><p>Another text</p></article></div>',
    '<p title="the hidden lake">{}</p><p hidden>Unseen</p><p style="display: none">Unseen</p>'])
def test_names_of_wrappers_and_attribute_values_hide_no_main_text(page):
    text = "The river rose in the night and the mill stood still."
    assert html_text.main_text(page.format(text)) == text


def test_formulas_are_text():
    page = "<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be.</p>"
    assert html_text.main_text(page) == "Let x=2 be."


def test_minimum_cut_equals_brute_force():
    draw = random.Random(4)
    for _ in range(100):
        n = draw.randint(1, 7)
        room = [{} for _ in range(n + 2)]
        for a, b in [(n, i) for i in range(n)] + [(i, n + 1) for i in range(n)] + [(i, j) for i in range(n) for j in range(i)]:
            room[a][b] = draw.random()
            room[b][a] = room[a][b] if b < n and a < n else 0.0
        cost = lambda side: sum(c for a in side for b, c in start[a].items() if b not in side)
        start = [dict(r) for r in room]
        found = html_text._source_side(room, n, n + 1)
        least = min(cost({n, *(i for i in range(n) if mask >> i & 1)}) for mask in range(1 << n))
        assert cost({i for i, on in enumerate(found) if on}) == pytest.approx(least)


def test_extract_text_takes_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "", None), (3, "<p>A page about things.", "v"), (3, "<p>A page about things.", "v")], "page_id long, html string, url string")
    rows = html_text.extract_text(pages, keep=["url"]).collect()
    assert sorted((r.page_id, r.text, r.n_chars, r.url or "") for r in rows) == [
        (1, "", 0, "u"), (2, "", 0, ""), (3, "A page about things.", 20, "v"), (3, "A page about things.", 20, "v")]


def test_line_runs_are_cut_where_they_repeat(spark):
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    a, b, c, d = line("a", 20), line("b", 20), line("c", 20), line("d", 60)
    texts = [f"{a}\n\n{b}\n{c}\nend", f"start\n{a}\n{b}\n {c} \nother", f"{a}\n{b}\nx", d, f"y\n{d}\nz", None, "", "\n".join([a] * 6), d]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_runs(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(9)] == [texts[0], "start\nother", texts[2], d, "y\nz", None, "", "\n".join([a] * 3), ""]
    assert [rows[i].removed_lines for i in range(9)] == [0, 3, 0, 0, 1, 0, 0, 3, 1]
    assert rows[0].found == "y"


def test_line_runs_repeat_whatever_their_white_space(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    tabs, wide = ("\t".join(f"t{i}" for i in range(60)), "\xa0".join(f"w{i}" for i in range(60)))
    few = "   ".join(f"f{i}" for i in range(20))
    texts = [f"{a}\n{b}", f"x\r\n{a}\r\n\t{b}\xa0\r\ny", tabs, f"x\n{tabs}", wide, f"x\n{wide}", few, f"x\n{few}"]
    rows = {r.doc_id: r for r in line_dedup.remove_repeated_runs(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(8)] == [texts[0], "x\r\ny", tabs, "x", wide, "x", few, texts[7]]


def test_vector_search_equals_brute_force(spark):
    make = np.random.default_rng(7)
    vectors = make.normal(size=(400, 8)).round(1)
    vectors[100:120] = vectors[5]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, []), (405, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    asked = table.where("vec_id % 50 = 0")
    for r in vector_search.top_matches(table, asked.union(asked.limit(3))).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(vectors * 256).astype("i8")
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert found.pop(q) == [(n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert not found


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_fingerprints_of_edits(spark, buckets):
    texts = ODD + ["The house of the old man stood by the river and the mill", "The house of the old man stood by the river and the mill", "Über das Haus"]
    rows = {r.doc_id: r for r in spot_signatures.fingerprint_edits(frame(spark, texts), buckets=buckets).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i].near_edited <= 1
    assert rows[len(ODD)].fingerprint == rows[len(ODD) + 1].fingerprint and rows[len(ODD)].near_next == 1


def test_empty_tables(spark, path):
    docs = frame(spark, ["a"]).limit(0)
    results = [bpe.token_digests(docs, path), packing.pack_documents(docs, path), line_dedup.remove_repeated_runs(docs),
               simhash.near_duplicates(docs), spot_signatures.fingerprint_edits(docs), language.identify(docs, language.train(docs)),
               html_text.extract_text(docs, "doc_id", "text"), toxicity.score_toxicity(docs, toxicity.Lexicon({}))]
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert [r.count() for r in [*results, vector_search.top_matches(none, none)]] == [0] * 9
