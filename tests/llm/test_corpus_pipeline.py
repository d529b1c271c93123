"""The pipeline stage by stage, and odd texts and pages, all made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kinvar.llm import mixing, near_copies, packing, quality_rules
from kinvar.llm.main_text import main_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy string"


def made_up_rows() -> list[tuple]:
    chance = random.Random(9)
    common = "the of and to in is that it was for".split()

    def text(words: int) -> str:
        rare = ["".join(chance.choices("abcdeilnorst", k=chance.randint(3, 8))) for _ in range(words)]
        return " ".join(word if i % 4 else chance.choice(common) for i, word in enumerate(rare)) + "."

    texts = [text(chance.randint(60, 200)) for _ in range(60)]
    texts += [texts[0].replace(" ", "\n"), texts[1], texts[2] + " changed", "", None, "### $$$ " * 40]
    rows = [(i, text, "en", f"s{i % 3}" if i % 7 else None, len(text or ""), "c", "d") for i, text in enumerate(texts)]
    return rows + rows[:20]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(made_up_rows(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_every_stage_decides_on_its_whole_input(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    good = stages["quality rules"](spark, docs, folder)
    verdicts = {r["doc_id"]: r["kept"] for r in quality_rules.judged(docs, carry=["doc_id"]).select("document.doc_id", "kept").collect()}
    expected = Counter(row for row in made_up_rows() if verdicts[row[0]])
    assert Counter(map(tuple, good.collect())) == expected
    assert not {63, 64, 65} & {row[0] for row in expected} and len(expected) > 50

    single = stages["exact copies"](spark, good, folder)
    first = {}
    for row in sorted(expected):
        first.setdefault(" ".join(row[1].split()), row)
    assert sorted(map(tuple, single.collect())) == sorted(first.values())

    apart = stages["near copies"](spark, single, folder)
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(single).collect()}
    assert sorted(map(tuple, apart.collect())) == sorted(row for row in first.values() if classes[row[0]] == row[0])
    assert classes[62] == 2

    mixed = stages["source mix"](spark, apart, folder)
    taken = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(apart).collect()}
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({doc_id: n for doc_id, n in taken.items() if n})
    assert mixed.columns == docs.columns

    lengths = defaultdict(int)
    for r in corpus_pipeline.run(spark, folder).collect():
        lengths[r["doc_id"]] += r["length"]
    assert set(lengths) == {doc_id for doc_id, n in taken.items() if n}


def test_pipeline_of_no_documents(spark, tmp_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).isEmpty()


@pytest.mark.parametrize("text", [" " * 1_000_000 + "end", "start" + "\n" * 1_000_000 + "end"], ids=["spaces", "lines"])
def test_very_long_white_space_has_the_same_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    ids = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert np.array_equal(packing.token_ids(text, folder), [*ids, packing.END_ID])


PARAGRAPH = "A paragraph of the article, with commas, and with words enough to count. " * 4


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">{}<div class="sidebar"><p>Elsewhere on this site.</p></div></div>',
    '<div class="site no-header"><div class="header">The site</div>{}</div>', "{}"])
def test_articles_in_wrappers(wrapper):
    article = (f'<article><div class="post-header"><h1>Headline</h1></div><p>{PARAGRAPH}</p>'
               '<section id="related-work"><p>Others have told this, too.</p></section>'
               '<div class="related"><a href="/a">Another story</a></div></article>')
    page = (f'<body><div class="menu"><a href="/">Home</a></div>{wrapper.format(article)}'
            f'<div class="comments"><p>{PARAGRAPH * 9}</p></div></body>')
    assert main_text(page).split("\n") == ["Headline", PARAGRAPH.strip(), "Others have told this, too."]


def test_large_buckets_link_to_one_document(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_DOCUMENTS", 8)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i % 190], f"x{i}", *words[i % 190 + 1:]])) for i in range(300)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.agg(F.countDistinct("class_id"), F.min("n_links")).first()[:] == (1, 299)
