"""Deduplication operators against brute force."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction

from craftmart.llm import queries, repeated_units, shingle_join, site_lines, suffix_dedup


def test_repeated_strings(docs, rows, none):
    first: dict[bytes, int] = {}
    bodies = {i: (t or "").encode() for i, t, *_ in rows}
    for i, body in bodies.items():
        for k in range(len(body) - 49):
            first.setdefault(body[k:k + 50], i)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    assert len(got) == len(rows)
    for i, body in bodies.items():
        gone = {b for k in range(len(body) - 49) if first[body[k:k + 50]] < i for b in range(k, k + 50)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(body) if k not in gone)
        assert sum(s.stop - s.start for s in got[i].spans) == got[i].n_removed == len(gone)
    assert suffix_dedup.remove_repeated_strings(none).count() == 0


def test_similar_documents(docs, rows, none):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if len(sets[a] & sets[b]) * 5 >= 4 * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: r for r in shingle_join.similar_documents(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert shingle_join.keep_one_per_group(docs).count() == len(set(group.values()))
    assert shingle_join.similar_documents(none).count() == 0


def test_linked_sets_share_a_block():
    """Sets at the very bound, of every size up to 60 and some above."""
    import numpy as np
    rng, least = np.random.default_rng(3), Fraction(4, 5)
    for size in [*range(1, 61), 200, 1000]:
        grams = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        smaller = grams[rng.permutation(size)[:-(-4 * size // 5)]]
        assert set(shingle_join.block_keys(grams, least)) & set(shingle_join.block_keys(np.sort(smaller), least))


def test_linked_sets_pass_the_bound_on_buckets():
    """Sets at the very bound may differ in no more buckets than their sizes allow."""
    import numpy as np
    rng, least = np.random.default_rng(4), Fraction(4, 5)
    for size in [*range(1, 61), 200, 1000]:
        grams = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        smaller = np.sort(grams[rng.permutation(size)[:-(-4 * size // 5)]])
        classes = [shingle_join.size_class(len(s), least)[0] for s in (grams, smaller)]
        large, small = (shingle_join.odd_buckets(s, least) for s in (grams, smaller))
        x, y = large[classes[0] - classes[1]], small[0]
        assert len(x) == len(y)
        assert np.bitwise_count((x ^ y).view(np.uint64)).sum() * 9 <= size + len(smaller)


def test_groups_larger_than_their_links(spark):
    """Thirty texts share half of their words with each other; five chains of ten
    texts move away from one of them step by step."""
    base = [f"base{k}" for k in range(40)]
    texts = [" ".join(base + [f"own{i}x{k}" for k in range(40)]) for i in range(30)]
    for i in range(5):
        words = texts[i].split()
        for step in range(10):
            words = words[4:] + [f"step{i}x{step}x{k}" for k in range(4)]
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert got == {i: i if i < 30 else (i - 30) // 10 for i in range(80)}


def test_lines_on_many_sites(docs, rows, none):
    sites = defaultdict(set)
    for _, text, _, source, *_ in rows:
        for line in (text or "").split("\n"):
            if source:
                sites[line.strip(" ")].add(source)
    wide = {x for x, found in sites.items() if len(found) >= 8 and x}
    assert wide
    got = {r.doc_id: r for r in site_lines.remove_spread_lines(docs, 8, "gone").collect()}
    for i, text, *_ in rows:
        kept = None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in wide)
        assert got[i].text == kept
    assert site_lines.remove_spread_lines(docs, 8).columns == docs.columns
    assert site_lines.remove_spread_lines(none, 8).count() == 0


def test_articles_copied_to_many_sites_stay(spark):
    """Twelve sites carry one article, twelve another with a word changed on
    each, and every site puts the same three-line menu above a text of its own."""
    menu = "Home and garden\nYour basket is empty\nSign in or register"
    article = "\n".join(" ".join(f"word{i}x{k}" for k in range(20)) for i in range(12))
    edited = [article.replace("word", "term").replace(f"term{i}x7", f"changed{i}") for i in range(12)]
    own = ["\n".join(" ".join(f"own{i}x{n}x{k}" for k in range(9)) for n in range(3)) for i in range(12)]
    texts = [f"{menu}\n{article}"] * 12 + edited + [f"{menu}\n{x}" for x in own]
    docs = spark.createDataFrame([(i, f"site{i % 12}", x) for i, x in enumerate(texts)],
                                 "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in site_lines.remove_spread_lines(docs, 10).collect()}
    assert [got[i] for i in range(len(texts))] == [article] * 12 + edited + own


def test_repeated_lines(docs, rows, none):
    seen = set()
    got = {r.doc_id: r for r in repeated_units.remove_repeated_units(docs).collect()}
    for i, text, *_ in rows:
        kept = []
        for line in re.findall(r"[^\n]*\n|[^\n]+$", text or ""):
            words = tuple(line.lower().split())
            if len(words) < 8 or words not in seen:
                kept.append(line)
            if len(words) >= 8:
                seen.add(words)
        assert got[i].text == (None if text is None else "".join(kept))
        assert got[i].n_removed == len(text or "") - len("".join(kept))
    assert repeated_units.remove_repeated_units(none).count() == 0


def test_a_line_in_every_document_stays_once(spark):
    common = "this one line stands in every single document here"
    rows = [(i, f"{common}\nonly document number {i} has this second line of its own") for i in range(300)]
    found = repeated_units.repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.stop) for r in found) == [(i, 0, len(common) + 1) for i in range(1, 300)]


def test_short_repeated_lines_go_from_stored_documents(spark, tmp_path):
    texts = ["All rights reserved.\n\none", "two\n\nall rights  reserved.\n\n没有空格的一行", "没有空格的一行\nthree\ntwo"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in queries.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {0: texts[0], 1: "two\n\n\n没有空格的一行", 2: "three\n"}


def test_passages_repeated_within_lines(spark):
    """One passage of 60 words stands in the middle of lines that differ otherwise."""
    passage = " ".join(f"Shared{k}" for k in range(60))
    own = lambda i, side: " ".join(f"own{i}{side}{k}" for k in range(30))
    texts = [f"{own(i, 'a')} {passage} {own(i, 'b')}\nlast line {i}" for i in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, "again " * 500), (21, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_units.remove_repeated_units(docs, runs=True).collect()}
    assert got[0].text == texts[0] and got[20].text == "again " * 500 and got[21].text is None
    for i in range(1, 20):
        assert all(word in got[i].text.split() for word in f"{own(i, 'a')} {own(i, 'b')}".split())
        assert sum(word.startswith("Shared") for word in got[i].text.split()) <= 40
        assert len(got[i].text) + got[i].n_removed == len(texts[i])
