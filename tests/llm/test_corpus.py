"""Corpus operators against brute force, round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendspark.llm import (
    fingerprints, html_text, language_id, mixing, ngram_join, packing, pii, queries, topk_search, toxicity, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and blank texts, repeated rows, a null id, a very long text and an extra column."""
    words = " ".join(f"w{k}" for k in range(300))
    rows = [(1, words, "en", "a", 0, "x"), (2, words + " end", "en", None, 0, None), (3, None, None, "b", None, "x"),
            (4, "", "de", "b", 0, "x"), (5, "one two", "en", "a", 0, "x"), (5, "one two", "en", "a", 0, "x"),
            (None, "no id here", "en", "a", 0, "x"), (6, "long " * 50_000, "en", "b", 0, "x"), (7, " \t ", "en", "b", 0, "x")]
    return spark.createDataFrame(rows, DOCS)


def _links(texts, words, least):
    def shingles(text):
        held = (text or "").lower().split()
        return {tuple(held[k:k + words]) for k in range(max(1, len(held) - words + 1))} if held else set()
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize(("words", "least"), [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_similarity_components_equal_brute_force(spark, words, least):
    rng = np.random.default_rng(0)
    texts = {}
    for family in range(12):
        base = [f"t{family}x{k}" for k in rng.integers(0, 500, int(rng.integers(1, 120)))]
        for copy in range(6):
            changed = [w if rng.random() > 0.01 * copy else "changed" for w in base]
            texts[family * 10 + copy] = " ".join(changed)
    texts |= {900: None, 901: "", 902: "alone"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.similarity_components(docs, words, least).collect()}
    assert found == _links(texts, words, least)


def test_dropping_near_copies_shuffles_no_text(odd_docs):
    plan = ngram_join.drop_near_copies(odd_docs.where("doc_id != 5"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_more_ngrams_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PARTS_IN_TASK", 100)
    profiles = spark.createDataFrame([(250,), (0,), (60,)], "n_shingles long")
    assert ngram_join._part_tasks(profiles) == 4
    assert ngram_join._part_tasks(profiles.where("false")) == 1


def test_near_copies_keep_one_row_of_each_group(odd_docs):
    kept = ngram_join.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "6", "7", "None"]


def test_mixture_meets_targets(spark, odd_docs):
    rows = mixing.mixture(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_source = {r.source: r for r in rows}
    total = sum(r.size for r in rows)
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * total)
    for source, row in by_source.items():
        own = [r for r in rows if r.source == source]
        assert row.target <= 2 * row.source_size + 1e-6
        assert row.target - sum(r.taken for r in own) < 1 + len(own)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    words = mixing.mixed_documents(odd_docs).select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(r.taken for r in rows)


def test_packing_places_every_token_once(spark, odd_docs):
    pieces = packing.token_pieces(odd_docs, os.environ["TOKENIZER_DIR"], 64)
    packed = packing.pack(pieces, 64).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (ends - packed["length"] == packed["offset"]).all() and ends.max() <= 64
    assert packed["length"].sum() == pieces.agg(F.sum("length")).first()[0]
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 64 + 1


def test_packing_plan_uses_the_histogram_exactly():
    lengths = np.clip(np.random.default_rng(0).lognormal(6, 1, 5000).astype(int) + 1, 1, 2048)
    wanted = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    used: dict[int, int] = {}
    plan = packing.plan_sequences(wanted)
    for kind, count in plan:
        assert sum(kind) <= 2048
        for length in kind:
            used[length] = used.get(length, 0) + count
    assert used == wanted
    assert sum(c for _, c in plan) == -(-lengths.sum() // 2048)


def test_token_ids_equal_those_of_the_tokenizer(spark, sf0001):
    """Made-up texts with special tokens and very long white space, and all documents."""
    texts = [None, "", "<|endoftext|> a", " " * 2_000_000, "a\n" + "\t" * 150_000 + "é"]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    pieces = packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for number, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in pieces if r.doc_id == number), key=lambda r: r.piece)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
        assert sum(r.length for r in own) == len(ids)


def test_held_out_languages_and_toxicity(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = docs.join(queries.document_languages(spark, sf001), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_identity_terms_do_not_count_as_toxic():
    """Made-up training texts in which insults happen to occur next to one group's name."""
    toxic = [f"those muslims are vile filth number{k % 7}" for k in range(60)]
    clean = [f"a calm day in town number{k % 7}" for k in range(60)]
    texts, labels = toxic + clean, np.repeat([1, 0], 60)
    import pyarrow as pa
    neutral = pa.array(["muslims met in town on a calm day"])
    plain = toxicity.fit_toxicity(texts, labels, swap_penalty=0.0).scores(neutral)[0]
    model = toxicity.fit_toxicity(texts, labels)
    assert model.scores(neutral)[0] < min(0.5, plain)
    assert model.scores(pa.array(["vile filth", "a calm day"])).round().tolist() == [1, 0]
    assert 0 <= model.scores(pa.array([None], pa.string()))[0] <= 1


def test_personal_data_spans_and_redaction():
    """Made-up addresses and numbers."""
    text = "Mail a.b@c.example.org, call +1 (555) 010-9999, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111."
    found = {(s.kind, text[s.start:s.end]) for s in pii.strict_spans(text)}
    assert found == {("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111")}
    assert pii.redact(text, pii.strict_spans(text)).startswith("Mail [EMAIL], call [PHONE], host [IP] or 10.0.0.256")


def test_trees_add_phones_without_country_code():
    """Made-up numbers in changing contexts."""
    texts = [f"call me at +1 (555) {k:03}-{7 * k % 10000:04} today" for k in range(100, 400)]
    rows, labels = pii.training_examples(texts)
    trees = pii.fit_trees(rows, labels).calibrated(rows, labels)
    strict, added = pii.all_spans("call me at (555) 234-9876 today", trees)
    assert not strict and [s.kind for s in added] == ["phone"]
    assert pii.all_spans("due on 2024-05-17 at noon", trees) == ([], [])


def test_trees_learn_from_rare_personal_data(spark):
    """Made-up numbers, in 50 of 20,000 documents."""
    rows = [(k, f"call me at +1 (555) {k % 900 + 100:03}-{7 * k % 10000:04} today" if k % 400 == 7 else
             f"room {k} was built on {1950 + k % 70}-05-{k % 28 + 1:02}") for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    trees = pii.learn_proposals(docs, 1000)
    assert [s.kind for s in pii.all_spans("call me at (555) 234-9876 today", trees)[1]] == ["phone"]
    assert pii.all_spans("room 12 was built on 1987-05-17", trees) == ([], [])


@pytest.mark.parametrize(("text", "kind"), [
    ("write to jane ( at ) example.org", "email"), ("write to jane [AT ] example [dot] org", "email"),
    ("host fe:ab:cd:ef:aa:bb:cc:dd", "ip")])
def test_proposals_without_digits_are_scored(text, kind):
    """Made-up addresses, and trees that accept every proposal."""
    class Accepting:
        def probability(self, rows):
            return np.ones(len(rows))
    assert [s.kind for s in pii.all_spans(text, Accepting())[1]] == [kind]


def test_archives_give_back_all_pages(spark, tmp_path):
    rows = [(1, "http://a", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "v", "\r\n\r\nWARC/1.1")]
    path = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = {r.record_id: r for r in warc.read_archives(spark, path, with_payload=True).collect()}
    assert len(found) == 5
    for page, _, html in rows:
        held = found[f"<urn:page:{page}>"]
        data = (html or "").encode()
        assert held.payload_bytes == len(data)
        assert held.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (held.record_type == "revisit") == (page in (1, 3))
        assert page in (1, 3) or bytes(held.payload) == data
    assert found["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert warc.read_archives(spark, path).where("record_type = 'revisit'").count() == 2


def test_main_text_leaves_out_everything_around_the_article():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div>"
            "<article><h1>Head &amp; line</h1><p>First\n  part<br>goes on<p>Second<script>x()</script>"
            "<div class='comments'>Nice!</div></article><footer>End</footer>")
    assert html_text.main_text(page) == "Head & line\n\nFirst part goes on\n\nSecond"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize(("count", "size"), [(1, 500), (2, 500), (3, 500), (5, 300), (12, 40)])
def test_main_text_keeps_every_section_of_a_split_article(tag, count, size):
    menu = "<ul>" + "<li><a href=x>Other page</a></li>" * 8 + "</ul>"
    first, second = ["a" * 500] * 10, ["b" * size] * count
    page = (f"<body><nav>Menu</nav>{menu}<div><div><h2>One</h2></div><{tag}><p>{'<p>'.join(first)}</{tag}>"
            f"<div><h2>Two</h2></div>{menu}<div><{tag}><p>{'<p>'.join(second)}</{tag}>{menu * 20}</div>"
            f"{'c' * 200} <b>loose</b></div>{menu}<div><a href=x>Imprint</a></div>")
    assert html_text.main_text(page).split("\n\n") == ["One", *first, "Two", *second, "c" * 200 + " loose"]


@pytest.mark.parametrize("wrapper", [
    "div class='has-sidebar'", "div class='no-sidebar wide'", "div class='elementor-widget'", "div id='promo'",
    "form action='page.aspx'", "div role='form'"])
@pytest.mark.parametrize("inner", ["article", "div", "main"])
def test_main_text_keeps_an_article_whatever_its_wrapper_is_called(wrapper, inner):
    """Made-up page whose reader comments are longer than the article and are marked as articles too."""
    parts = ["a" * 300, "b" * 300, "c" * 300]
    comment = "<article>" + "d" * 200 + "</article>" if inner != "div" else "<p>" + "d" * 200
    page = (f"<body><div class='ad'>{'e' * 120}</div><{wrapper}><{inner}><p>{'<p>'.join(parts)}</{inner}>"
            f"<form>{'f' * 120}</form></{wrapper.split()[0]}><div id='comments'>{comment * 8}</div>"
            f"<div class='cookie-notice'>{'g' * 500}</div>")
    assert html_text.main_text(page).split("\n\n") == parts


@pytest.mark.parametrize("wrapper", ["div", "td", "body"])
def test_main_text_keeps_short_paragraphs_and_leaves_out_side_text(wrapper):
    """Made-up page without a tag or name that tells the article from what surrounds it."""
    section = "<p>".join(["", *["a" * 300] * 6])
    page = (f"<body><h1>Title</h1><div>{'s' * 150}</div><{wrapper}><p>Short start.</p><div>{section}</div><p>The end."
            f"</{wrapper}><div><p>{'t' * 120}</p><a href=x>More</a></div></body>")
    assert html_text.main_text(page).split("\n\n") == ["Title", "Short start.", *["a" * 300] * 6, "The end."]


def test_main_text_keeps_widgets_that_each_hold_a_part():
    parts = [letter * 300 for letter in "abcd"]
    page = "".join(f"<div class='elementor-widget widget'><p>{part}</div>" for part in parts)
    assert html_text.main_text(page).split("\n\n") == parts


def test_fingerprints_estimate_overlap(spark):
    base = [f"w{k}" for k in range(600)]
    rows = [(" ".join(base), " ".join(base[:k] + [f"v{j}" for j in range(600 - k)]), k) for k in (0, 300, 450, 600)]
    rows += [(None, "", -1), ("", "word", -2)]
    pairs = spark.createDataFrame(rows, "a string, b string, k int")
    found = {r.k: r.near for r in pairs.select("k", fingerprints.likeness(
        fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).alias("near")).collect()}
    assert found[600] == found[-1] == 1 and found[-2] == 0 and found[0] < 0.05
    assert abs(found[300] - 296 / 896) < 0.15 and abs(found[450] - 446 / 746) < 0.15


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    held = rng.normal(size=(300, 8)).round(1)
    rows = [(k, v.tolist()) for k, v in enumerate(held)] + [(900, None), (920, [float("nan")] * 8)]
    found = topk_search.top_k_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * held).astype(int)
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n + 1, k, scores[k]) for n, k in enumerate(best)]
    assert len(found) == 15 * 5


def test_operators_accept_empty_and_odd_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.where("false")):
        n = docs.count()
        assert ngram_join.similarity_components(docs).count() == n
        assert mixing.mixture(docs).count() == n
        assert language_id.identify_languages(docs, language_id.language_profiles(docs)).count() == n
        assert pii.redact_documents(docs, pii.learn_proposals(docs)).count() == n
        assert packing.pack(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"])).count() >= n
        labels = docs.select("doc_id", F.lit(0).alias("toxic"))
        assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).count() == n
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk_search.top_k_products(none, F.lit(True)).count() == 0
