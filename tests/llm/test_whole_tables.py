"""Corpus jobs over whole tables, compared with plain-Python versions of what they promise."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from earshot.llm import jobs, language_id, link_trust, sharding
from earshot.sources.tables import read_table
from tests.conftest import table_set

TABLES = ["sf0.01", "odd"]


def rows_of(frame) -> list[tuple]:
    return [tuple(r) for r in frame.collect()]


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def fold(doc_id, parts: int) -> int:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % parts


def plain_language(text, profiles: language_id.Profiles) -> tuple[str, float]:
    """Adds up, n-gram by n-gram, how far each is from its place in every profile."""
    spaced = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in (text or "").lower())).rstrip()
    if not spaced:
        return "und", 0.0
    padded = f" {spaced} "
    counts = Counter(padded[at : at + n] for n in (1, 2, 3) for at in range(len(padded) - n + 1))
    del counts[" "]
    code = lambda gram: sum(ord(c) << 21 * place for place, c in enumerate(gram))
    own = sorted((-n, code(gram)) for gram, n in counts.items())[: profiles.size]
    column = {gram: at for at, gram in enumerate(profiles.grams.tolist())}
    away = []
    for ranks in profiles.ranks.tolist():
        places = [ranks[column[gram]] if gram in column else -1 for _, gram in own]
        away.append(sum(abs(place - at) if place >= 0 else profiles.size for at, place in enumerate(places)))
    return profiles.languages[away.index(min(away))], 1 - min(away) / (profiles.size * len(own))


@pytest.mark.parametrize("tables", TABLES)
def test_nearest_language_of_every_document(spark, tables):
    documents = read_table(spark, table_set(tables), "documents")
    rows = rows_of(documents.select("doc_id", "text", "lang"))
    profiles = language_id.learn_profiles(documents.where(jobs.fold(4) != 2))
    for _, text, _ in rows:
        language, score = language_id.identify(text, profiles)
        expected, nearness = plain_language(text, profiles)
        assert (language, score) == (expected, pytest.approx(nearness))


def test_languages_of_documents_kept_out_of_the_profiles(spark):
    base = table_set("sf0.01")
    known = dict(rows_of(read_table(spark, base, "documents").where("lang is not null and text rlike '[a-z]'").select("doc_id", "lang")))
    found = rows_of(jobs.document_languages(spark, base))
    assert all(held_out == (fold(doc_id, 4) == 2) for doc_id, held_out, *_ in found)
    right = [language == known[doc_id] for doc_id, held_out, language, _ in found if held_out and doc_id in known]
    assert len(right) > 100 and sum(right) >= 0.98 * len(right)


def plain_shard(doc_id, tree: list[sharding.Shard]) -> int:
    """Goes down region, rack and shard; on each level the lowest stretched draw wins."""
    key = xxhash.xxh64_intdigest("" if doc_id is None else str(doc_id), seed=42)
    left = tree
    for name in (lambda s: s.region, lambda s: f"{s.region}/{s.rack}", lambda s: f"{s.region}/{s.rack}/{s.number}"):
        weights = defaultdict(float)
        for shard in left:
            weights[name(shard)] += shard.weight
        draw = lambda child: -math.log(((xxhash.xxh64_intdigest(child, seed=key) >> 11) + 1) / 2**53) / weights[child]
        chosen = min(weights, key=draw)
        left = [shard for shard in left if name(shard) == chosen]
    return left[0].number


@pytest.mark.parametrize("tables", TABLES)
def test_shard_of_every_document(spark, tables):
    base = table_set(tables)
    tree = sharding.even_tree(jobs.SHARDS)
    found = rows_of(jobs.document_shards(spark, base))
    expected = []
    for doc_id, text in rows_of(read_table(spark, base, "documents").select("doc_id", "text")):
        raw = (text or "").encode()
        expected.append((doc_id, len(raw) + 8, zlib.crc32(raw), "key", plain_shard(doc_id, tree), plain_shard(doc_id, sharding.grown(tree))))
    assert in_order((*r[:5], r[6]) for r in found) == in_order(expected)
    slots = defaultdict(list)
    for row in found:
        slots[row[4]].append(row[5])
        assert row[6] in (row[4], jobs.SHARDS)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def plain_rank(links: dict[str, dict[str, float]], seeds: list[str]) -> dict[str, float]:
    start = dict.fromkeys(seeds, 1 - link_trust.DAMPING)
    scores = start
    for _ in range(100):
        following = defaultdict(float, start)
        for source, score in scores.items():
            total = sum(links.get(source, {}).values())
            for target, weight in links.get(source, {}).items():
                following[target] += link_trust.DAMPING * score * weight / total
        scores = following
    return scores


def plain_verdicts(pages: list[tuple], rules: list[link_trust.Rule]) -> list[tuple]:
    lower = lambda host: "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    judged, links, back, fitting = [], defaultdict(Counter), defaultdict(dict), defaultdict(list)
    for page_id, url, html in pages:
        _, mark, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0] if mark else ""
        path = re.split("[?#]", rest[len(host) :])[0]
        host = lower(host)
        fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        rule = max(fits, key=lambda r: (len(r.name), len(r.host)), default=None)
        judged.append((page_id, host, path, rule))
        fitting[host].append(rule.verdict if rule else None)
        for target in re.findall(r'href="https?://([^/?#"]+)', html or ""):
            if host and lower(target) != host:
                links[host][lower(target)] += 1
    for source, targets in links.items():
        for target, n in targets.items():
            back[target][source] = n / sum(targets.values())
    seeds = lambda verdict: [host for host, found in fitting.items() if 2 * found.count(verdict) > len(found)]
    trust, distrust = plain_rank(links, seeds("allow")), plain_rank(back, seeds("block"))
    blocked = {h for h, score in distrust.items() if score >= link_trust.LEAST_DISTRUST and score > trust.get(h, 0)}
    return [(i, host, path, rule and rule.name, rule.verdict if rule else "block" if host in blocked else "allow") for i, host, path, rule in judged]


@pytest.mark.parametrize("tables", TABLES)
def test_verdict_of_every_page(spark, tables):
    base = table_set(tables)
    pages = rows_of(read_table(spark, base, "pages").select("page_id", "url", "html"))
    assert in_order(rows_of(jobs.page_verdicts(spark, base))) == in_order(plain_verdicts(pages, jobs.URL_RULES))


def test_verdicts_over_links_between_hosts(spark):
    """Made-up pages: hosts that link to a blocked one, directly and over others, and to an allowed one."""
    link = lambda *hosts: "".join(f'<a href="http://{h}/x">x</a>' for h in hosts)
    pages = [
        (1, "http://bad.net/a", link("far.example")),
        (2, "http://NEAR.example/a", link("bad.net", "bad.net", "good.org")),
        (3, "http://far.example/a?q#f", link("near.example", "other.example")),
        (4, "http://good.org/fr/a", link("liked.example")),
        (5, "http://liked.example", link("bad.net", "liked.example")),
        (6, "http://other.example/", None),
        (7, None, link("bad.net")),
        (8, "no address", ""),
        (8, "no address", ""),
    ]
    found = rows_of(link_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), jobs.URL_RULES))
    expected = plain_verdicts(pages, jobs.URL_RULES)
    assert in_order(found) == in_order(expected)
    assert {verdict for _, _, _, rule, verdict in found if rule is None} == {"allow", "block"}


def test_model_beats_word_counts_on_documents_kept_out(spark):
    found = rows_of(jobs.document_probabilities(spark, table_set("sf0.01")))
    assert all(row[1] == (fold(row[0], 10) == 0) for row in found)
    kept_out = [row for row in found if row[1]]
    tokens = sum(row[2] for row in kept_out)
    base, score = (sum(row[i] for row in kept_out) / tokens for i in (5, 6))
    assert score > base + 0.1
