"""The corpus pipeline as a whole, and fairness of its judgements, on made-up texts and credentials."""

import hashlib

import corpus_pipeline
import pytest

from forcelab.llm import decontaminate, quality, secrets

STORY = " ".join(f"On day {i} the keeper of lamp {i * 7} wrote that wave {i * i} had reached the {i}th step of stair {i}." for i in range(12))
OTHER = " ".join(f"Box {i * 3} in the cellar held {i + 5} letters, and letter {i * 11} spoke of garden {i * i} with {i + 2} trees." for i in range(12))
QUIZ = " ".join(f"Which bridge over river {i} was closed in spring {i * 13}?" for i in range(6))
KEY = "password = " + "hunter2hunter2"


@pytest.fixture
def stages(spark):
    """Runs the first four stages, whose columns stay those of the documents."""
    def run(docs, root):
        for _, stage in corpus_pipeline.STAGES[:4]:
            docs = corpus_pipeline.stored(stage(spark, docs, root), "tested_stage")
        return docs
    return run


def test_pipeline_keeps_the_callers_columns(spark, stages, tmp_path):
    own = {"copy": 1, "text_hash": 2, "n_hit": 3, "n_words": 4, "lost_share": 5, "clean_text": 6, "matches": 7, "contaminated": 8, "own": 9}
    texts = {1: STORY, 2: OTHER, 3: STORY + " The end.", 4: QUIZ, 5: None, 6: "", 7: f"{OTHER[::-1]}. {KEY} was found.", None: STORY}
    rows = [(i, t, *own.values(), {"a": 1}) for i, t in texts.items()] + [(2, OTHER, *own.values(), {"a": 1})]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, {', '.join(f'{c} int' for c in own)}, labels map<string,int>")
    root = str(tmp_path)
    spark.createDataFrame([(1, QUIZ)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = stages(docs, root)
    assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert kept.count() == len(found) and {None, 1, 2} <= set(found) <= {None, 1, 2, 7}
    assert all(r[c] == v for r in found.values() for c, v in own.items()) and all(r.labels == {"a": 1} for r in found.values())
    assert all("hunter2" not in r.text for r in found.values()) and found[1].text == STORY
    docs.select("doc_id", "text").write.parquet(f"{root}/documents.parquet")
    encoded = corpus_pipeline.run(spark, root)
    assert sorted(encoded.columns) == ["doc_id", "n_tokens", "token_ids"] and encoded.count() == len(found)
    assert stages(docs.limit(0), root).count() == 0


def test_a_large_benchmark_is_searched_in_passes(spark):
    docs = spark.createDataFrame([(1, STORY, {"a": 1}), (2, QUIZ + " " + STORY, {"a": 1}), (3, None, {})], "doc_id int, text string, labels map<string,int>")
    items = spark.createDataFrame([(1, QUIZ), (2, STORY[:300]), (3, OTHER)], "item_id int, text string")
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    once, often = (sorted(tuple(r) for r in decontaminate.mark_contaminated(docs, items, **o).select(*columns).collect()) for o in ({}, {"items_bytes": 100}))
    assert once == often and [r[3] for r in once] == [1, 2, 0]


def test_ordinary_texts_are_kept(spark):
    texts = ["The committee met on Tuesday and agreed on the budget for the new school. Work on the roof will start as soon as the snow has gone",
             "यह एक साधारण वाक्य है जिसमें दस से अधिक शब्द हैं और यह पूर्ण विराम पर समाप्त होता है।", "هل تعلم أن هذه جملة عادية تحتوي على أكثر من عشر كلمات وتنتهي بعلامة استفهام؟",
             "วันนี้ อากาศ ดี มาก เรา ไป เดิน เล่น ที่ สวน สาธารณะ กับ เพื่อน",
             "The minister said on Monday that the new privacy policy of the national library would be put before parliament in the autumn session."]
    kept = quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [r.kept for r in kept] == [True] * len(texts) and [r.clean_text for r in kept] == texts


def test_names_and_random_strings_are_told_apart(spark):
    """Models trained on samples of prose, tried on names that aren't in it and on strings made from digests."""
    docs = spark.createDataFrame([(i, f"{STORY} {OTHER} {QUIZ}"[i * 7:]) for i in range(60)], "doc_id int, text string")
    models = secrets.CharacterModels.train(*secrets.labelled_samples(docs))
    words = "user account balance database maximum number retries allowed customer invoice shipping address manager factory session timeout handler".split()
    names = []
    for i in range(len(words) * 20):
        a, b, c, d = (words[(i * k + k * k) % len(words)] for k in (1, 3, 5, 7))
        names += [f"{a}_{b}_{c}_{d}", a + b.title() + c.title() + d.title(), f"/{a}/{b}/{c}-{d}", f"{a}-{b}-2024-03-{i % 28 + 1:02d}"]
    letters = secrets.KEY_CHARACTERS[:62]
    random = ["".join(letters[b % 62] for b in hashlib.sha256(str(i).encode()).digest()[:24]) for i in range(1000)]
    assert sum(models.score(n) > models.min_ratio for n in names) < 0.01 * len(names)
    assert sum(models.score(r) > models.min_ratio for r in random) >= 0.95 * len(random)
