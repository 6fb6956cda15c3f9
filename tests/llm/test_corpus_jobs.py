"""Each operator on small made-up rows, compared with a plain-Python version of its result."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import decontamination, language_id, link_trust, neural_lm, packing, quality, sharding, token_files
from earshot.llm import token_ids as encoders
from earshot.llm.components import connected_components
from earshot.llm.html_template import class_order, extract_main_text, main_text
from earshot.llm.jobs import document_duplicates, tokenizer_file
from earshot.llm.near_duplicates import near_duplicates
from earshot.llm.token_ids import PieceEncoder, leave_encoder, take_encoder, token_ids

DRAW = np.random.default_rng(1)
VOCABULARY = ["".join(DRAW.choice(list("abcdeimnorstu"), DRAW.integers(2, 8))) for _ in range(600)]


def prose(words: int, seed: int) -> list[str]:
    return np.random.default_rng(seed).choice(VOCABULARY, words).tolist()


def changed(words: list[str], at: int) -> list[str]:
    return [*words[:at], "Changed", *words[at + 1 :]]


BASE = prose(200, 1)
# Made-up documents: copies, near copies, nulls, empty, short, very long and repeated rows.
TEXTS = [
    (1, " ".join(BASE)),
    (2, " ".join(BASE).upper()),
    (3, "\n".join(changed(BASE, 50))),
    (4, " ".join(changed(changed(BASE, 50), 120))),
    (5, " ".join(prose(200, 2))),
    (6, None),
    (7, ""),
    (8, " \t\n "),
    (9, "two words"),
    (10, "Two  WORDS"),
    (11, " ".join(prose(20_000, 3))),
    (12, "é ß 漢字 x! é ß 漢字 x! é ß 漢字 x!\nline one\nline one\n<b>#5$</b>"),
    (12, "é ß 漢字 x! é ß 漢字 x! é ß 漢字 x!\nline one\nline one\n<b>#5$</b>"),
    (None, " ".join(BASE)),
    (13, "a  b   c\n\n d \t e  "),
]
KINDS = "doc_id long, text string, node string, n string"


@pytest.fixture(scope="module")
def documents(spark):
    """The rows with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, "x", None) for r in TEXTS], KINDS).repartition(3)


def words_of(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(spark, documents):
    rows = {(r.doc_id): r for r in near_duplicates(documents, least_percent=85).collect()}
    sets = {}
    for doc_id, text in TEXTS:
        words = words_of(text)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets if i is not None}
    alike = [(a, b) for a in least for b in least if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    for a, b in alike * len(least):
        least[a] = min(least[a], least[b])
    for i in least:
        assert (rows[i].n_shingles, rows[i].component_id, rows[i].kept) == (len(sets[i]), least[i], least[i] == i)
    assert rows[None].component_id is None and rows[None].kept
    assert near_duplicates(documents.limit(0)).count() == 0


def test_near_duplicates_of_one_large_group(spark):
    """Made-up copies of one text with up to two changed words each."""
    rows = [(i, " ".join(changed(changed(BASE, i % 200), (7 * i) % 200))) for i in range(400)] + [(1000 + i, " ".join(prose(50, 90 + i))) for i in range(50)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert sorted(r.doc_id for r in found) == [0, *range(1000, 1050)]


def test_training_data_keeps_one_of_two_copies_at_80_percent(spark, tmp_path):
    """Made-up copies with four changed words, 176 of 216 shingles in common; the job that lists groups starts at 85 %."""
    import corpus_pipeline

    words = [f"w{i}" for i in range(200)]
    copy = [f"new{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.without_duplicates(spark, table, "").collect()] == [1]
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert document_duplicates(spark, str(tmp_path)).where("kept").count() == 2


def test_near_duplicates_along_revisions(spark):
    """Made-up revision chains: each text changes one more word of the one before, so distant ones differ."""
    rows = []
    for chain in range(40):
        words = prose(100, 2_000 + chain)
        order = np.random.default_rng(chain).permutation(100)
        for step in range(60):
            words[order[step]] = f"new{chain}x{step}"
            rows.append((1000 * chain + step, " ".join(words)))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(96)} for i, t in rows}
    least = {i: i for i in sets}
    for i in sets:
        for j in range(i - i % 1000, i):
            common = len(sets[i] & sets[j])
            if 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((least[i], least[j]))
                least = {k: low if v == high else v for k, v in least.items()} if low != high else least
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), least_percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == least


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (70, 50), (80, 80)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_languages_of_held_out_texts(spark):
    """Two made-up languages over different letters, half of the rows unlabelled."""
    make = lambda letters, seed: " ".join("".join(np.random.default_rng(seed * 50 + k).choice(list(letters), 5)) for k in range(50))
    rows = [(i, make("aeionrst" if i % 2 else "aukmpwyz", i), ("left" if i % 2 else "right") if i < 40 else None) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(table)
    found = table.select("doc_id", language_id.language_of("text", profiles).alias("r")).collect()
    assert all(r.r.lang_pred == ("left" if r.doc_id % 2 else "right") and 0 < r.r.score <= 1 for r in found)
    assert [language_id.identify(t, profiles) for t in (None, "", "12 !? 34")] == [("und", 0.0)] * 3
    assert language_id.identify("word", language_id.learn_profiles(table.limit(0))) == ("und", 0.0)


@lru_cache(maxsize=None)
def ids_of(file: str, text, end: int) -> np.ndarray:
    from tokenizers import Tokenizer

    return np.array(Tokenizer.from_file(tokenizer_file(file)).encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_token_files_read_back(spark, documents):
    blocks = token_files.write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), 0)
    found = sorted(token_files.read_token_files(blocks).collect(), key=lambda r: r.start)
    start = 0
    assert [r.doc_id for r in found] == sorted((i for i, _ in TEXTS), key=lambda i: i or 0)
    for row in found:
        ids = ids_of("byte_bpe_50k.json", dict(TEXTS)[row.doc_id], 0)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(documents.limit(0), tokenizer_file("byte_bpe_50k.json"), 0)
    assert token_files.read_token_files(empty).count() == 0


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_texts_that_name_added_tokens(file):
    """Made-up texts with the tokenizers' own marks between ordinary words."""
    texts = ["one two", "one <|endoftext|> two", "<|startoftext|>", "", "a <|endoftext|><|endoftext|>\nb, c.", "one two", " <|endoftext|> "]
    found = list(token_ids(pa.array(texts), PieceEncoder(tokenizer_file(file)), 7))
    assert [x.tolist() for x in found] == [ids_of(file, t, 7).tolist() for t in texts]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_random_texts(file):
    """Made-up texts of letters, marks, signs and all kinds of white space."""
    from tokenizers import Tokenizer

    parts = list("abAZéİıß09.,'-_$“…") + [" "] * 6 + ["  ", "\n", "\n\n", "\r\n", "\t", "'s", "\u00a0", "\u2003", "\u3000", "\u0085", "\u0301", "日", "İ.", "\u200b", "<|endoftext|>"]
    draw = random.Random(8)
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(20_000)]
    expected = [e.ids + [7] for e in Tokenizer.from_file(tokenizer_file(file)).encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in token_ids(pa.array(texts), PieceEncoder(tokenizer_file(file)), 7)] == expected


def test_next_task_takes_the_encoder_or_it_is_freed(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    first = take_encoder(path)
    leave_encoder(path, first)
    assert take_encoder(path) is first
    monkeypatch.setattr(encoders, "IDLE_SECONDS", 0.01)
    leave_encoder(path, first)
    time.sleep(0.5)
    assert take_encoder(path) is not first


def test_blocks_of_wide_ids():
    ids = np.random.default_rng(2).integers(0, 2**32, 70_001, dtype=np.uint64).astype("<u4")
    assert (token_files.decode_block(*token_files.encode_block(ids), len(ids)) == ids).all()


def test_packing_loses_no_token(spark, documents):
    pieces = sorted(packing.pack(documents, tokenizer_file("word_bpe_49k.json"), 2, sequence_tokens=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for row in pieces:
        ids = ids_of("word_bpe_49k.json", dict(TEXTS)[row.doc_id], 2)
        assert row.sequence_id * 64 + row.offset == place and row.offset + row.length <= 64 and row.doc_tokens == len(ids)
        assert row.ids == ids[row.start : row.start + row.length].tobytes()
        place += row.length
    assert place == sum(len(ids_of("word_bpe_49k.json", t, 2)) for _, t in TEXTS)


def test_probabilities(spark, documents):
    found = neural_lm.score_texts(documents, "doc_id % 3 <> 0").collect()
    assert len(found) == len(TEXTS)
    learned = [t for i, t in TEXTS if i is not None and i % 3]
    counts = Counter(w for t in learned for w in [*words_of(t), None])
    total = sum(counts.values())
    for row in found:
        words = [*words_of(dict(TEXTS)[row.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert neural_lm.score_texts(documents.where("doc_id is null"), "false").count() == 1


def test_class_probabilities_sum_to_one():
    vocabulary = neural_lm.Vocabulary(*[np.zeros(0)] * 3, np.arange(256.0), np.ones(256), 1, 1)
    weights = neural_lm._new_weights(vocabulary)
    logs = neural_lm.class_log10(weights, np.tile([3, 1, 4, 1], (256, 1)), np.arange(256))
    assert (10**logs).sum() == pytest.approx(1, abs=1e-4)


def test_benchmark_passages(spark, documents):
    items = [(1, " ".join(BASE[20:45])), (2, "Two words"), (3, "x"), (4, None), (5, "..."), (None, " ".join(BASE[:30])), (6, " ".join(prose(20_000, 3)[70:95])), (2, "Two words"), (7, " ".join(BASE[15:40]))]
    split = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    cut = lambda t: split.findall((t or "").encode().lower())
    windows = {}
    for item, text in items:
        words = cut(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size and item else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    table = spark.createDataFrame(items, "item_id long, text string")
    for most in (1_000_000, 40):
        marked = decontamination.mark_passages(documents, table, "found", pass_windows=most)
        assert marked.columns == [*documents.columns, "found"]
        digest = decontamination.items_digest("found.items").alias("digest")
        for row in marked.select("doc_id", "found.*", decontamination.covered_words("found").alias("hit"), digest).collect():
            words, hit, names = cut(dict(TEXTS)[row.doc_id]), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if own := windows.get(tuple(words[i : i + size])):
                        hit.update(range(i, i + size))
                        names |= own
            expected = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
            assert (row.n_words, row.hit, row.digest) == (len(words), len(hit), expected)
    assert decontamination.mark_passages(documents, table.limit(0), "found").where("size(found.items) > 0").count() == 0


def test_shards(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "repeat('é', cast(id % 5 as int)) as text", "id as shard").repartition(7)
    found = sharding.assign_shards(rows, sharding.even_tree(24)).toPandas()
    assert set(found["shard"]) == set(range(24)) and found["shard"].value_counts().between(650, 1020).all()
    assert set(found["grown_shard"][found["shard"] != found["grown_shard"]]) == {24}
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in found.groupby("shard"))
    assert (found["size"] == 8 + 2 * (found["doc_id"] % 5)).all()
    assert sharding.assign_shards(rows.limit(0), sharding.even_tree(3)).count() == 0


def test_a_heavier_shard_only_gains(spark):
    tree = sharding.even_tree(16)
    assert sharding.place(spark.range(3).selectExpr("id", "'taken' as a"), tree, "a", "id").dtypes == [("id", "bigint"), ("a", "int")]
    heavier = [s._replace(weight=3.0) if s.number == 5 else s for s in tree]
    both = sharding.place(sharding.place(spark.range(20_000), tree, "a", "id"), heavier, "b", "id")
    moved = both.where("a <> b").toPandas()
    assert len(moved) and not (moved["b"] // 8 == 1).any()  # shards 8 to 15 are the other region


def test_url_rules_and_link_trust(spark):
    """A made-up web: spam.net is blocked, and one host links to it."""
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    rows = [
        (1, "http://Spam.NET/a?b", ""),
        (2, "https://friend.com/en", link("spam.net") + link("spam.net")),
        (3, "https://good.org/fr/1#x", link("other.com")),
        (4, "http://other.com", link("friend.com") * 0),
        (5, None, None),
        (6, "no url", "<p>"),
        (7, "x://a.example.net/en/", ""),
        (8, "x://example.network/", ""),
    ]
    rules = [link_trust.Rule("block", "net", "/"), link_trust.Rule("allow", "example.net", "/en/"), link_trust.Rule("allow", "org", "/fr/")]
    found = {r.page_id: tuple(r)[1:] for r in link_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {
        1: ("spam.net", "/a", "net/", "block"),
        2: ("friend.com", "/en", None, "block"),
        3: ("good.org", "/fr/1", "org/fr/", "allow"),
        4: ("other.com", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("a.example.net", "/en/", "example.net/en/", "allow"),
        8: ("example.network", "/", None, "allow"),
    }


def test_distrust_settles_along_a_chain(spark):
    """A made-up chain of hosts, each linking to the one before; the first is blocked and 0.15 * 0.85 ** 7 < 0.05."""
    rows = [(i, f"http://h{i}.com/", f'<a href="http://h{i - 1}.com/">x</a>' if i else "") for i in range(14)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = link_trust.judge_pages(table, [link_trust.Rule("block", "h0.com", "/")])
    assert sorted(r.page_id for r in found.where("verdict = 'block'").collect()) == list(range(7))


def test_settled_scores_of_a_ring(spark):
    """Two hosts that pass all of their rank to each other."""
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "source string, target string, weight double")
    scores = dict(link_trust.personalised_pagerank(edges, spark.createDataFrame([("a",)], "host string")).collect())
    assert scores == pytest.approx({"a": 0.15 / (1 - 0.85**2), "b": 0.15 * 0.85 / (1 - 0.85**2)}, abs=1e-4)


def test_quality_counts_and_classifier(spark, documents):
    """Made-up labels: texts full of symbols are bad."""
    good = [(100 + i, " ".join(prose(80, 500 + i)), 1) for i in range(60)]
    bad = [(200 + i, " ".join(w + "$$$" for w in prose(80, 600 + i)), 0) for i in range(60)]
    labelled = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.train_quality(labelled.drop("quality"), labelled.select("doc_id", "quality"))
    unseen = [(1, " ".join(prose(90, 7_000))), (0, " ".join(w + "$$$" for w in prose(90, 7_001)))]
    for row in spark.createDataFrame(unseen, "good int, text string").select("good", quality.quality_of("text", model)["kept"].alias("kept")).collect():
        assert row.kept == bool(row.good)
    for row in documents.select("doc_id", quality.quality_of("text", model).alias("r")).collect():
        text = dict(TEXTS)[row.doc_id] or ""
        words = text.encode().split()
        lines = [x for x in text.split("\n") if x.encode().split()]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if len(runs) < 1000 else None
        assert tuple(row.r)[:4] == (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        if again is not None:
            assert row.r.n_repeat_words == len(again)
            assert row.r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
    nothing = quality.train_quality(labelled.limit(0), labelled.limit(0))
    assert documents.where(quality.quality_of("text", nothing)["kept"]).count() > 0


def test_main_text_of_a_site(spark):
    """Made-up pages of one site: the same frame and notice around different articles."""
    frame = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='side-bar ads'>Buy</div>"
        "<p>Read  our terms</p><div id=content><h1>Title {0}</h1><p>Some {0} <b>bold {0}</b>\n text &amp; more {0}<p>Second&nbsp;block {0}<br>goes on {0}</div>"
        "<div class=comments><p>First!</p></div><footer>&copy; us</footer></body></html>"
    )
    rows = [(i, "http://a.example/x", frame.format(i)) for i in range(5)] + [(9, None, None), (10, "http://b.example/", "")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3].text == "Title 3\nSome 3 bold 3 text & more 3\nSecond block 3 goes on 3"
    assert found[3].n_chars == len(found[3].text)
    assert (found[9].text, found[10].text, found[9].url) == ("", "", None)


def test_article_is_the_main_slot():
    assert main_text("<body><p>before</p><article><h1>A</h1><p>b<b>c</article><p>after") == "A\nbc"
    assert main_text(None) == "" and main_text("<") == "<"


def site_texts(spark, pages):
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_articles_that_a_site_repeats_stay(spark):
    """Made-up pages: one article under four urls, without an article tag."""
    page = "<body><nav>Menu</nav><h1>Storm</h1><div><p>It rained all day.</p><p>Then it stopped.</p></div></body>"
    assert site_texts(spark, [page] * 4) == ["Storm\nIt rained all day.\nThen it stopped."] * 4


def test_notices_inside_articles_go(spark):
    """Made-up pages whose articles all hold one notice, in elements with names that differ per page."""
    pages = [
        f"<body class='page post-{i}'><div>About this site</div><article id=post-{i} class='post share-enabled related'><h1>Title {i}</h1>"
        f"<p>First words of {i} and some more.</p><div class=box>Write to us today</div><p>Last words of {i}, which end it.</p></article></body>"
        for i in range(6)
    ]
    assert site_texts(spark, pages) == [f"Title {i}\nFirst words of {i} and some more.\nLast words of {i}, which end it." for i in range(6)]


def test_main_text_of_difficult_pages():
    assert main_text("<body><form action=/x><div>The whole page lies in a form.</div><input></form></body>") == "The whole page lies in a form."
    assert main_text("<p>Long text of the page itself.</p><form>Your name</form>") == "Long text of the page itself."
    assert main_text("<article class='related'><p>a</p><article class='comment'>b</article></article>") == "a"
    assert main_text('<p title="x>one</p><p>two</p>') == "one\ntwo"
    assert main_text("a < b<p>c") == "a < b\nc"


@pytest.mark.parametrize("part", ["<a x ", '<a x="', "<div>", "<", "</", "<!--", "<p>a", "<b>"])
def test_broken_markup_takes_time_in_proportion(part):
    start = time.process_time()
    main_text(part * (1_000_000 // len(part) // (1 if ">" not in part else 10)))
    assert time.process_time() - start < 5


def test_classes_nest_or_cross():
    classes = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}
    nested = class_order([1, 3, 4, 2, 5], classes)
    assert all(order for order, _ in nested.values()) and nested[1][1] == nested[3][1] == 0 != nested[2][1]
    assert class_order([1, 3, 2, 4], classes)[2][0] == 0


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    """Made-up tables with every kind of row above and clean texts between them."""
    import corpus_pipeline

    clean = [(100 + i, " ".join(prose(100, 900 + i)), "xx") for i in range(30)]
    table = spark.createDataFrame([(*r, "xx") for r in TEXTS] + clean, "doc_id long, text string, lang string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i, _, _ in clean], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(prose(100, 900)[5:30]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
    assert {r.doc_id for r in docs.collect()} == {None, 1, 5, 11, *range(101, 130)}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.agg({"length": "sum"}).first()[0] == packed.where("start = 0").agg({"doc_tokens": "sum"}).first()[0]
