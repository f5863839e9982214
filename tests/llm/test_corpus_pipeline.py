"""Every stage of the corpus pipeline on made-up documents whose fate is known."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, TOXIC, COPIES, POOR = range(100), range(100, 160), range(200, 230), range(300, 303)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(3)
    syllables = ["ka", "lo", "mi", "ren", "sto", "vu", "pel", "dra"]
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(400)]
    # "grolm" and "snarp" stand for insults.
    texts = {i: " ".join(rng.sample(words, 60)) for i in CLEAN}
    texts |= {i: " ".join(rng.sample([*rng.sample(words, 50), *["grolm", "snarp"] * 3], 56)) for i in TOXIC}
    texts |= dict.fromkeys(COPIES, " ".join(rng.sample(words, 60)))
    texts |= dict(zip(POOR, [None, "", "too short"]))
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, rng.choice(["en", "de"]), f"s{i % 3}", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in [*CLEAN, *TOXIC]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.columns == columns
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert sorted(left["toxicity"]) == [*CLEAN, *COPIES, *POOR]
    assert sorted(left["quality rules"]) == [*CLEAN, *COPIES]
    assert len(left["near duplicates"]) == len(CLEAN) + 1 and set(left["near duplicates"]) > set(CLEAN)
    assert set(left["mixture"]) <= set(left["near duplicates"]) and len(set(left["mixture"])) > len(CLEAN) / 2
    assert sorted(left["packing"]) == sorted(left["mixture"])


def test_whole_run_packs_clean_documents_alone(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    packed = {r.doc_id for r in pieces}
    assert len(packed & set(CLEAN)) > len(CLEAN) / 2
    assert len(packed - set(CLEAN)) <= 1 and packed <= {*CLEAN, *COPIES}
    assert max(r.offset + r.length for r in pieces) <= 2048
