"""All steps of the corpus pipeline on small tables that the tests build. All texts are made up."""

import numpy as np
import pytest

import corpus_pipeline
from kiln.storage import new_output_dir

RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefghiklmnoprstuvw"), 6)) for _ in range(2000)]
#: Extra columns carry names that the steps use inside.
EXTRA = ["taken", "words", "planned", "copy", "size", "node", "key", "family", "keys", "class_id", "hash", "score"]
COLUMNS = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def base(spark):
    folder = new_output_dir(spark, "test-pipeline")
    item, copied = prose(30), prose(200)
    insult = "you are a stupid worthless idiot and everyone hates you"
    texts = {0: copied, 1: copied + " end", 2: f"{prose(50)} {item} {prose(20)}", 3: None, 4: "", 5: "one word", 6: prose(20_000), 7: copied}
    texts |= {i: prose(60) for i in range(10, 130)}
    texts |= {i: f"{prose(15)} {insult} {prose(15)}" for i in range(130, 190)}
    rows = [(i, t, None if i == 10 else "en", None if i == 11 else f"s{i % 3}", *EXTRA) for i, t in texts.items()]
    labels = [(i, int(i >= 130)) for i in texts if i >= 10 and i % 4]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_step_takes_effect(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = {}
    for name, step in corpus_pipeline.STAGES[:4]:
        after = step(spark, docs, base)
        assert after.columns == docs.columns
        rows = after.collect()
        assert all([r[c] for c in EXTRA] == EXTRA for r in rows)
        kept[name] = {r.doc_id for r in rows}
    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    assert everything - kept["toxicity"] == set(range(130, 190))
    assert everything - kept["near duplicates"] == {1, 7}
    assert everything - kept["benchmark decontamination"] == {2}
    assert kept["mixing"] <= everything
    digest = corpus_pipeline.write_tokens(spark, docs, base)
    assert digest.count() == len(everything)


def test_whole_pipeline(spark, base):
    # The mix may take a document twice; what earlier steps dropped never comes back.
    found = {r.doc_id for r in corpus_pipeline.run(spark, base).select("doc_id").collect()}
    assert found and found.isdisjoint({1, 2, 7, *range(130, 190)})


@pytest.mark.parametrize("kind", ["empty", "repeated"])
def test_steps_on_odd_tables(spark, base, kind):
    docs = spark.read.parquet(f"{base}/documents.parquet").filter("doc_id < 6")
    docs = docs.limit(0) if kind == "empty" else docs.unionAll(docs)
    for name, step in corpus_pipeline.STAGES:
        rows = step(spark, docs, base).collect()
        assert bool(rows) == (kind == "repeated"), name
