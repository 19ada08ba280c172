"""The corpus pipeline, stage by stage, over small made-up documents with odd rows."""

import pytest

import corpus_pipeline
from tests.llm.samples import DOCS, ODD, documents


@pytest.fixture()
def tables(spark, workdir):
    """A folder with labels, of which a quarter are toxic; the toxic texts hold insults."""
    spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(workdir + "/labels.parquet")
    return workdir


def corpus():
    rows = [(100 + i, f"quiet river number {i} and garden {i * 7} " * 5 + "you stupid idiot " * (8 if i % 4 == 0 else 0), "ab"[i % 2]) for i in range(200)]
    return rows + ODD + [(None, "a text without an id", "a"), (400, "one more plain text about a garden", None), (400, "one more plain text about a garden", None)]


def test_every_stage_keeps_what_it_should(spark, tables):
    docs, left = documents(spark, corpus()), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialise(stage(spark, docs, tables), f"{tables}/{name.replace(' ', '-')}")
        left[name] = docs.select("doc_id").collect()
        if name != "packing":
            assert docs.columns == DOCS.names
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    toxic = {100 + i for i in range(0, 200, 4)}
    assert not ids["toxicity"] & toxic and {100 + i for i in range(200)} - toxic <= ids["toxicity"]
    assert {1, 2} - ids["exact dedup"] and len({1, 2, 3} & ids["exact dedup"]) == 1
    assert len(left["exact dedup"]) == len(ids["exact dedup"])  # repeated rows are copies too
    assert ids["near-duplicates"] <= ids["exact dedup"] and None in ids["near-duplicates"]
    assert ids["packing"] == ids["source mix"] <= ids["near-duplicates"]


def test_no_documents(spark, tables):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
