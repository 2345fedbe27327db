"""The text operators on small tables made up here, odd rows included.

Names, addresses and numbers in these texts are invented for the tests.
"""

import itertools
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from cellpulse.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    jaccard_join,
    language,
    main_text,
    personal_data,
    quality,
    token_counts,
    url_rules,
)

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 8))) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=words))


def edited(text: str, every: int) -> str:
    words = text.split()
    words[::every] = [rng.choice(VOCABULARY) for _ in words[::every]]
    return " ".join(words)


def table(spark, texts, columns="doc_id bigint, text string, score string, bucket int"):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], columns)


ODD = [None, "", " \n\t ", "one", "One", "two words", "..!", "a" * 5000, "\U0001F600 é ok"]


# --- Jaccard join -------------------------------------------------------------


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force_groups(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if common and 100 * common >= 75 * (len(a) + len(b) - common):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_jaccard_groups_equal_brute_force(spark):
    texts = list(ODD)
    for size in (4, 6, 7, 9, 15, 40, 70, 300):
        base = prose(size)
        texts += [base, base.upper(), base + " " + prose(1)]
        texts += [edited(base, every) for every in (20, 35, 60, 150)]
    # A group of copies and a shared passage, both beyond the size at which keys count as common.
    base, passage = prose(90), prose(55)
    texts += [edited(base, rng.randint(40, 90)) for _ in range(40)]
    texts += [f"{passage} {prose(rng.randint(3, 60))}" for _ in range(40)]
    found = jaccard_join.jaccard_groups(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(texts)


def test_an_id_with_several_texts_has_the_links_of_all(spark):
    a, b, c, d = (prose(90) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, edited(b, 80)), (4, c), (5, d), (6, c), (6, d)]
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4)}


def test_jaccard_hubs_are_sought_for_shared_keys_only(spark, monkeypatch):
    plans = {}
    stored = jaccard_join.stored

    def watched(rows, name):
        plans[name] = rows._jdf.queryExecution().optimizedPlan().toString()
        return stored(rows, name)

    monkeypatch.setattr(jaccard_join, "stored", watched)
    jaccard_join.jaccard_groups(table(spark, ["a b c d e f", "a b c d e f g", None]))
    plan = plans["shared-subsets"]
    assert plan.index("Window [max(") < plan.index("Filter ((texts") < plan.index("Window [count(")


def test_jaccard_groups_of_an_empty_table(spark):
    assert jaccard_join.jaccard_groups(table(spark, ["x"]).limit(0)).count() == 0


# --- BPE and token counts -----------------------------------------------------


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.default_ranks()


def test_bpe_equals_the_public_library_and_decodes(spark, ranks):
    texts = [
        *ODD, "it's  we'll\n\n x", " " * 300, "ab" * 400, "=-" * 90, "<|endoftext|>", "x\x1cy　z\x85",
        prose(300), "".join(map(chr, range(32, 9000))),
    ]
    encoding = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_bpe.encode_texts(table(spark, texts), ranks)
    for row in tokens.collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    back = byte_bpe.decode_ids(tokens, ranks).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(texts)}


def test_bpe_joins_the_blocks_of_long_pieces_exactly(ranks):
    encoding = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [
        "".join(rng.choices(VOCABULARY, k=20_000)), "".join(rng.choices("的一是不了人我在", k=3000)),
        " " + "─" * 1001, "=" * 777, "ー" * 1001 + "x", "aab" * 700, " " + "ha" * 1501,
    ]
    for _ in range(100):
        texts.append("".join(rng.choices(rng.choice(["ab", "the", "ainost", "é─的"]), k=rng.randint(150, 700))))
    found = byte_bpe.BytePairCodec(ranks).encode([t.encode() for t in texts])
    for text, (ids, decoded) in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert decoded == text.encode()


def test_bpe_remembers_pieces_in_use(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 2)
    codec = byte_bpe.BytePairCodec(ranks)
    texts = [b"walks walked walking qzxv"]
    expected = codec.encode(texts)
    monkeypatch.setattr(codec, "_learn", None)
    assert codec.encode(texts) == expected


def test_bpe_decodes_nothing_unless_asked(ranks, monkeypatch):
    texts = [t.encode() for t in ("it's  well", "", prose(50))]
    expected = [ids for ids, _ in byte_bpe.BytePairCodec(ranks).encode(texts)]
    monkeypatch.setattr(byte_bpe.BytePairCodec, "decode", None)
    assert byte_bpe.BytePairCodec(ranks, decoded=False).encode(texts) == [(ids,) for ids in expected]


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 1500, 1500, 4000]
    counts = spark.createDataFrame([(n,) for n in lengths], "n_tokens bigint")
    rows = token_counts.length_histogram(counts).collect()
    assert sorted(r.n_tokens for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.documents == lengths.count(r.n_tokens)
        assert r.documents_from == sum(n >= r.n_tokens for n in lengths)
        assert r.tokens_up_to == sum(n for n in lengths if n <= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    assert token_counts.length_histogram(counts.limit(0)).count() == 0


# --- decontamination ------------------------------------------------------------


def test_benchmark_items_are_found_inside_documents(spark):
    items = [prose(n) for n in (12, 40, 90)] + ["", None, "two words"]
    texts = [
        *ODD,
        f"{prose(3000)} {items[0].upper()}! {prose(500)}",
        f"{prose(30)} {' '.join(items[1].split()[:36])} {prose(30)}",
        f"{prose(30)} {' '.join(items[1].split()[:20])} {prose(30)}",
        f"{items[2]} {items[0]}",
        prose(400),
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.contained_items(table(spark, texts), benchmark).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id) for r in found} == {
        (ODD.index("two words"), 5), (n, 0), (n + 1, 1), (n + 3, 2), (n + 3, 0)
    }


# --- addresses and pages ----------------------------------------------------------


def test_longest_site_rule_decides(spark):
    urls = {
        "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/#t": ("example.net", "/de/", "net/", "block"),
        "http://notnet/": ("notnet", "/", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://big-casino.example.com/en/": ("big-casino.example.com", "/en/", None, "block"),
        "http://casinos.example.com/en/": ("casinos.example.com", "/en/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    rules = [url_rules.site_rule(*r) for r in url_rules.SITE_RULES] + [url_rules.host_word_rule("casino")]
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == dict(enumerate(urls.values()))


def test_main_text_leaves_out_everything_else():
    html = """<html><head><title>T</title></head><body><nav><ul><li>Menu</ul></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p><b>First
      part.<br>Goes   on.<p>Ok.</p><form>Search</form><script>var t="</p>";</script>
      <section id="comments"><p>Nice article, thank you very much for writing it!</p></section>
      </article><aside>Other</aside><footer>Imprint</footer></body></html>"""
    assert main_text.main_text(html) == "A & B\nFirst part. Goes on.\nOk."
    assert main_text.main_text("") == main_text.main_text("<p><p></div>") == ""


def test_main_text_survives_wrappers_with_listed_names():
    parts = [prose(60), prose(50), prose(4), prose(70)]
    text = "".join(f"<p>{p}</p>" for p in parts)
    aside = f'<div class="sidebar"><p>{prose(20)}</p></div>'
    widgets = "".join(f'<div class="elementor-widget-container"><p>{p}</p></div>' for p in parts)
    for page in (
        f'<div class="has-sidebar"><article>{text}</article>{aside}</div>',
        f'<div class="has-sidebar"><div>{text}</div>{aside}</div>',
        f'<article><div class="widget">{text}</div></article>{aside}',
        f"<article>{widgets}</article>{aside}",
    ):
        assert main_text.main_text(f"<body>{page}</body>") == "\n".join(parts)


def test_main_text_prefers_the_text_to_a_teaser():
    parts = [prose(80), "Ok.", prose(90), prose(70)]
    text = "".join(f"<p>{p}</p>" for p in parts)
    links = "".join(f'<li><a href="/{i}">{prose(1)}</a></li>' for i in range(9))
    teaser = '<article><h3><a href="/x">Also new</a></h3><p><a href="/x"><b>More</b></a></p></article>'
    for page in (
        f"<div>{text}</div><div><ul>{links}</ul></div>{teaser}",
        f"<main><article>{text}</article></main><div><ul>{links}</ul></div>{teaser}",
        f'<article>{text}</article><div id="comments"><article>{text * 9}</article></div>',
    ):
        assert main_text.main_text(f"<body>{page}</body>") == "\n".join(parts)


# --- personal data ------------------------------------------------------------------


def test_personal_data_by_pattern_and_by_context(spark):
    texts = [None, "", "mail a.b@c.example.org, 10.0.0.300 and 10.0.0.7; +1 (017) 555-7713"]
    texts += [f"{prose(5)} reach us: user{i}@mail.example.org now" for i in range(12)]
    texts += ["they said reach us: agent-007-x now"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert rows[0].spans == rows[1].spans == []
    assert [texts[2][s.start : s.end] for s in rows[2].base] == ["a.b@c.example.org", "10.0.0.7", "+1 (017) 555-7713"]
    last = rows[len(texts) - 1]
    assert last.base == [] and [texts[-1][s.start : s.end] for s in last.spans] == ["agent-007-x"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked[0] is None and masked[2] == "mail <email>, 10.0.0.300 and <ip>; <phone>"
    assert masked[len(texts) - 1] == "they said reach us: <context> now"


def test_identifiers_without_digits_are_found_by_context(spark):
    names = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(12)]  # made-up people
    texts = [f"please write to: {n}@mail.example.org today" for n in names] + ["please write to: anna-berg-x today"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [texts[12][s.start : s.end] for s in rows[12].spans] == ["anna-berg-x"]


def test_contexts_are_learned_along_a_chain(spark):
    # Each context shares values with the next one; only the first has seeds.
    rows = [("c1", f"seed {i}", True) for i in range(5000)]
    for k, shared in enumerate((500, 50, 5), 1):
        rows += [(f"c{c}", f"{k} {i}", False) for c in (k, k + 1) for i in range(shared)]
    rows += [("other", f"{i}", False) for i in range(9)]
    tokens = spark.createDataFrame(rows, "context string, value string, seed boolean")
    assert {r.context for r in personal_data.good_contexts(tokens).collect()} == {"c1", "c2", "c3", "c4"}


# --- fingerprints ---------------------------------------------------------------------


def test_fingerprints_estimate_similarity_and_find_near_copies(spark):
    base = prose(400)
    texts = [*ODD, base, base.upper(), edited(base, 90), prose(400)]
    n = len(ODD)
    prints = {
        r.doc_id: r.print
        for r in fingerprints.add_fingerprint(table(spark, texts).select("doc_id", "text"), "text", "print").collect()
    }
    assert prints[n] == prints[n + 1] and prints[0] == prints[1]
    pairs = fingerprints.near_duplicates(table(spark, texts)).collect()
    a, b = shingles(texts[n]), shingles(texts[n + 2])
    assert {(r.a, r.b): round(r.similarity, 6) for r in pairs} == {
        (n, n + 2): round(len(a & b) / len(a | b), 6),
        (n, n + 1): 1.0,
        (ODD.index("one"), ODD.index("One")): 1.0,
    }


def test_near_copies_are_compared_in_bands_whose_least_text_is_unlike(spark):
    chunks = [prose(40) for _ in range(10)]
    near = " ".join(chunks)
    # Each shares less than 75 % with the near copies, and together they hold the least text of every band.
    parts = [" ".join(some) for some in itertools.combinations(chunks, 7)]
    pairs = fingerprints.near_duplicates(table(spark, [*parts, near, edited(near, 130)])).collect()
    assert (len(parts), len(parts) + 1) in {(r.a, r.b) for r in pairs}


def test_long_unrelated_texts_have_unlike_fingerprints():
    numbers = np.random.default_rng(3)
    a, b = (
        fingerprints.fingerprint(numbers.integers(0, 2**64, 200_000, np.uint64, endpoint=False)) for _ in range(2)
    )
    equal = sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4))
    assert len(a) == 512 and equal <= 2
    assert fingerprints.fingerprint(np.zeros(0, np.uint64)) == ""


# --- trained operators ------------------------------------------------------------------


def test_languages_and_quality_are_learned(spark):
    words = {"aa": ["kala", "mato", "lanka", "takana"], "bb": ["shrink", "thrust", "bright", "wrought"]}
    rows = [(i, " ".join(rng.choices(words[k], k=60)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == k for i, _, k in rows[80:])
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(table(spark, [None, "", "123 .."]), model).collect()}
    assert set(odd.values()) == {("und", 0.0)}
    assert language.train_language_model(docs.limit(0)) is None

    labels = docs.select("doc_id", (F.col("lang") == "aa").cast("int").alias("quality"))
    judge = quality.train_quality_model(docs, labels.where("doc_id < 80"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, judge).collect()}
    assert all((scores[i] >= 0.5) == (k == "aa") for i, _, k in rows[80:])
    assert all(0 <= r.score <= 1 for r in quality.score_quality(table(spark, ODD), judge).collect())


# --- all stages --------------------------------------------------------------------------


def test_stages_keep_rows_with_missing_and_repeated_ids(spark, tmp_path):
    item, copied = prose(30), prose(60)
    texts = [prose(40) for _ in range(4)]
    rows = [(None, texts[0], None), (None, texts[1], "aa"), (7, texts[2], "aa"), (7, texts[3], "aa")]
    rows += [(None, copied, "aa"), (None, copied, "aa"), (3, copied, "aa"), (3, copied, "aa"), (None, "..", "aa")]
    rows += [(None, f"{prose(9)} {item}", "aa"), (7, f"{prose(9)} {item} {prose(9)}", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each_group, corpus_pipeline.without_benchmark):
        docs = stage(spark, docs, str(tmp_path))
    kept = sorted((r.text, r.doc_id, r.lang) for r in docs.collect())
    assert kept == sorted([(texts[0], None, "aa"), (texts[1], None, "aa"), (texts[2], 7, "aa"), (texts[3], 7, "aa"), (copied, 3, "aa")])


# --- unclosed tags, long texts and empty tables ----------------------------------------


def test_elements_without_end_tags_keep_the_article():
    page = '<body><p>one<p class="share">Share<p>two<p>three'
    assert main_text.main_text(page) == "one\ntwo\nthree"
    article = "A long sentence of the article, with many words in it. " * 3
    listed = f'<ul><li>{article}<li class="promo">Buy now<li>{article}</ul>'
    assert main_text.main_text(listed).split("\n") == [article.strip()] * 2
    cells = f'<table><tr><td>{article}<td class="ad">Buy<tr><td>{article}</table>'
    assert main_text.main_text(cells).count("A long sentence") == 6 and "Buy" not in main_text.main_text(cells)


def test_long_pages_and_many_addresses_take_little_time():
    started = time.process_time()
    assert main_text.main_text("<body>" + "<p>some words here" * 100_000).count("\n") == 99_999
    assert len(personal_data.base_spans(" @a.b" * 100_000 + " me@a.b" * 10_000)) == 10_000
    assert time.process_time() - started < 60


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows: main_text.extract_main_text(rows, "doc_id", "text"),
        lambda rows: byte_bpe.encode_texts(rows, byte_bpe.default_ranks()),
        personal_data.find_personal_data,
        lambda rows: fingerprints.compare_texts(rows.select("doc_id", "text", "score"), "text", ["score"]),
        lambda rows: jaccard_join.jaccard_groups(rows),
        lambda rows: language.identify_language(rows, None),
        lambda rows: token_counts.length_histogram(token_counts.token_counts(rows, byte_bpe.default_ranks())),
    ],
)
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(table(spark, ["x"]).limit(0)).count() == 0
