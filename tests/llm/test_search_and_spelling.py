"""Spelling variants, lexical search and nearest neighbours against plain versions, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinvar.llm import lexical_search, spelling
from kinvar.llm.neighbours import nearest_neighbours

DOCUMENTS = "doc_id long, text string, n string, word string, size string"


def made_up_documents(spark, seed: int = 5):
    """Texts of few syllables, some with odd letters, NULL, empty and repeated rows, and clashing column names."""
    chance = random.Random(seed)
    parts = ["ter", "na", "io", "ßen", "ñe", "Ka", "ÿ", "lo", "×", "a", "b", "n"]
    words = ["".join(chance.choices(parts, k=chance.randint(1, 4))) for _ in range(500)]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 90), cum_weights=[i * i for i in range(1, 501)])) for _ in range(150)]
    texts += [None, "", "  \n ", "12 34", "ŝtono日本 İstanbul \x7f naïve", "terna " * 3000, "x" * 50_000, *texts[:5]]
    rows = [(i, text, "n", "w", "s") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], DOCUMENTS), [(i, text or "") for i, text, *_ in rows + rows[:3]]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), text)


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(rows) -> dict:
    counts = Counter()
    for doc_id, text in rows:
        for word in map(lower, re.findall("[A-Za-zÀ-ÿ]+", text)):
            check = zlib.crc32(f"{doc_id}:{word}".encode())
            place = check % len(word)
            counts[word if check % 97 else word[:place] + word[place + 1:]] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, len(near[word]), counts.get(forms[word]))
    return found


@pytest.mark.parametrize("crowded", [20_000, 4])
def test_spelling_variants_equal_a_plain_version(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "GROUP_WORDS", crowded)
    documents, rows = made_up_documents(spark)
    found = spelling.spelling_variants(spelling.vocabulary(documents)).collect()
    expected = plain_variants(rows)
    assert len(found) == len(expected) > 100
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert any(form for form, *_ in expected.values())


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(spelling.vocabulary(spark.createDataFrame([], DOCUMENTS))).isEmpty()


def plain_terms(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def plain_search(rows, queries) -> dict:
    texts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in rows]
    sizes = [sum(held.values()) for _, held in texts]
    number, total = sum(map(bool, sizes)), sum(sizes)
    holders = Counter(term for _, held in texts for term in held)
    found = {}
    for query, text in queries:
        scored = []
        for (doc_id, held), size in zip(texts, sizes, strict=True):
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holders[term] + 1)))
                * (10 ** 9 * held[term] // (1000 * held[term] + 12 * (75 + 25 * size * number // total)))
                for term in plain_terms(text) if term in held)
            if score > 0:
                scored.append((-score, doc_id))
        found[query] = [(doc_id, -score) for score, doc_id in sorted(scored)[:20]]
    return {query: best for query, best in found.items() if best}


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_a_plain_version(spark, monkeypatch, small):
    if small:  # several blocks, tiles and columns for one term
        for name, value in (("BLOCK_QUERIES", 3), ("TILE_TERMS", 5), ("TILE_DOCUMENTS", 7), ("TILE_WEIGHT", 20_000)):
            monkeypatch.setattr(lexical_search, name, value)
    documents, rows = made_up_documents(spark)
    asked = [(i, text) for i, text in rows[:8]] + [(90, None), (91, "日本 NAÏVE ŝtono日本"), (92, "terna " * 50), (93, "nowhere")]
    queries = spark.createDataFrame([*asked, asked[0]], "item_id long, text string")
    found = defaultdict(list)
    for r in lexical_search.search(documents, queries).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append((r["doc_id"], r["score"]))
        assert r["rank"] == len(found[r["item_id"]])
    assert found == plain_search(rows, [(i, text or "") for i, text in asked])


def test_search_of_empty_tables(spark):
    documents, _ = made_up_documents(spark)
    nobody = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(documents, nobody).isEmpty()
    assert lexical_search.search(documents.limit(0), spark.createDataFrame([(1, "terna")], nobody.schema)).isEmpty()


def vectors(spark, rows):
    rows = [(i, v and [x if x is None else float(x) for x in v], "q") for i, v in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1, 0]), (1, [2, 0]), (2, [1, 0]), (3, [1, 1]), (4, [-1, 0]), (5, [0, 0]), (6, None), (7, [None, 1]),
            (8, [float("nan"), 1]), (9, [float("inf"), 1]), (10, [1, 0, 0]), (50, [0, 3e38]), (None, [1, 0]), (0, [1, 0])]
    found = nearest_neighbours(vectors(spark, rows), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    half = math.sqrt(0.5)
    expected = [(0, 1, 1, 1), (0, 2, 2, 1), (0, 3, 3, half), (0, 4, 50, 0), (0, 5, 4, -1),
                (50, 1, 3, half), (50, 2, 0, 0), (50, 3, 0, 0), (50, 4, 1, 0), (50, 5, 2, 0)]
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    assert [r["score"] for r in found] == pytest.approx([e[3] for e in expected])
    assert nearest_neighbours(vectors(spark, []), F.col("vec_id") % 50 == 0).isEmpty()


@pytest.mark.parametrize(("factor", "least"), [(1.0, 1.0), (None, 0.95)])
def test_recall_of_neighbours(spark, factor, least):
    chance = np.random.default_rng(3)
    values = chance.normal(size=(6000, 32)).astype(np.float32)
    values[:2000] = values[0]  # one vector holds a third of the rows
    rows = vectors(spark, [(i, v.tolist()) for i, v in enumerate(values)])
    chosen = {"factor": factor} if factor else {}
    found = defaultdict(list)
    for r in nearest_neighbours(rows, F.col("vec_id") % 50 == 0, **chosen).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    units = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 6000, 50):
        cosines = np.round(units @ units[query], 12)
        best = [i for i in np.lexsort((np.arange(6000), -cosines)).tolist() if i != query][:5]
        hits += len(set(best) & set(found[query]))
    assert hits >= least * 5 * 120
