"""Every stage on made-up documents with odd rows, and on an empty table."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, counts string, doc string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(f"shared{i}" for i in range(30))
    item = " ".join(f"question{i}" for i in range(25))
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(40)]
    texts += [texts[0], f"{texts[1]} end", f"before it {passage} one", f"{passage} after it two", f"some {item} text", None, "", "  "]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "s", "c", "d") for i, t in enumerate(texts)]
    rows += [(None,) * 8, rows[3]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_apply_their_decisions(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["toxicity"]) == {*range(48), None}
    assert 40 not in kept["near duplicates"] and set(range(40)) <= set(kept["near duplicates"])
    cut = kept["repeated passages"]
    assert "shared5" in cut[42].text and cut[43].text == "after it two" and cut[43].n_chars == 12
    assert set(cut) - set(kept["benchmark decontamination"]) == {44}
    assert set(kept["source mix"]) <= set(kept["benchmark decontamination"])


def test_stages_take_empty_tables(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).isEmpty()
