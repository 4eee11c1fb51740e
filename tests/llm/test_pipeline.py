"""The stages from documents to packed sequences, on a small made-up table."""

from __future__ import annotations

import corpus_pipeline
from demandcast.llm.tables import store
from tests.llm.samples import SCHEMA, frame, rows


def test_each_stage_works_on_what_the_one_before_kept(spark):
    prose = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(30)]
    near = prose[0].replace("w0x59", "other")
    table = rows() + [(1000 + i, text, "big", "n", "r", "d", "c") for i, text in enumerate([*prose, prose[1], near, "too short"])]
    docs, ids = frame(spark, table), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, ""), "stage")
        before, ids[name] = ids[list(ids)[-1]] if ids else {row[0] for row in table}, {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids[name] <= before
        if name != "packed":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert set(range(1000, 1032)) <= ids["quality"] and 1032 not in ids["quality"]
    assert 1001 in ids["exact copies"] and 1030 not in ids["exact copies"] and 1031 in ids["exact copies"]
    assert 1000 in ids["near copies"] and 1031 not in ids["near copies"] and set(range(1000, 1030)) <= ids["near copies"]
    assert ids["packed"] == ids["source mixture"]
