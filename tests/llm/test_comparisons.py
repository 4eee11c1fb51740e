"""Fingerprints, source differences and hard negatives against brute force on small made-up tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from demandcast.llm import fingerprints, hard_negatives, source_divergence
from tests.llm.samples import frame, rows


def test_fingerprints_agree_as_often_as_weighted_words(spark):
    docs = rows()
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(frame(spark, docs)).collect()}
    assert len(found) == len(docs)
    weights = {i: Counter((text or "").lower().split() or [""]) for i, text, *_ in docs}
    errors = []
    for a, b in [(i, j) for i in found for j in found if i < j]:
        shared, joint = (weights[a] & weights[b]).total(), (weights[a] | weights[b]).total()
        same = sum(found[a][k:k + 4] == found[b][k:k + 4] for k in range(0, len(found[a]), 4)) / fingerprints.SAMPLES
        errors.append(same - shared / joint)
        if weights[a] == weights[b]:
            assert found[a] == found[b]
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.35


def test_a_row_is_compared_with_its_edited_text_and_the_next_row(spark):
    text = " ".join(f"w{i}" for i in range(300))
    table = [(1, 1, text, text), (1, 2, text.replace("w1", "v1"), ""), (2, 1, "", None)]
    found = fingerprints.compared(spark.createDataFrame(table, "part long, row long, text string, edited string").fillna(""), "part", "row").collect()
    first, second, third = sorted(found)
    assert first.near_edited == 1 and 0.3 < first.near_next < 0.65 and second.near_edited == 0 and second.near_next is None and third.near_edited == 1


def _audited(spark, docs) -> None:
    con = duckdb.connect()
    con.register("given", docs.toPandas())
    con.sql("create view documents as select * from given")
    assert sorted(map(tuple, source_divergence.audit(docs).collect())) == sorted(con.sql(source_divergence.AUDIT_SQL).fetchall())


def test_source_differences_equal_the_sql(spark):
    docs = rows()
    langs = [("de", None), ("de", "a"), ("de", "b"), (None, "a"), ("de", "c")]
    table = [(i, text, *langs[i % 5]) for i, text, *_ in docs]
    table += [(900, "alone", "fr", "x"), (901, None, "fr", "y"), (902, "", "de", "silent"), (903, "ZÄ zÄ Zä a1b", "de", "a")]
    _audited(spark, spark.createDataFrame(table, "doc_id long, text string, lang string, source string").repartition(3))


def test_no_documents_have_no_source_differences(spark):
    assert source_divergence.audit(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).isEmpty()


@pytest.mark.parametrize("scale", [1.0, 3e6])
def test_hard_negatives_equal_brute_force(spark, scale):
    import random
    rng = random.Random(5)
    vectors = [[scale * rng.choice([-1, 0, 0.25, 0.5, 1]) for _ in range(4)] for _ in range(300)]
    table = [(i, i % 3, vector, "x") for i, vector in enumerate(vectors)]
    odd = [(None, 1, vectors[0], "x"), (900, None, vectors[0], "x"), (901, 1, None, "x"), (902, 1, [1.0, None, 1.0, 1.0], "x"),
           (903, 1, [1.0, float("nan"), 1.0, 1.0], "x"), (904, 1, [1.0, float("inf"), 1.0, 1.0], "x"), (905, 1, [1.0], "x")]
    given = spark.createDataFrame(table + odd, "key long, kind long, v array<double>, anchor string").repartition(4)
    found = hard_negatives.hard_negatives(hard_negatives.whole_vectors(given, "key", F.col("kind"), "v"), F.col("id") % 10 == 0).collect()
    want = []
    for i, kind, vector, _ in table[::10]:
        scored = sorted((-sum(int(256 * a) * int(256 * b) for a, b in zip(vector, v)), j, k == kind) for j, k, v, _ in table if j != i)
        for score, positive, _ in [row for row in scored if row[2]][:5]:
            window = [row for row in scored if not row[2] and 50 * -score <= 100 * -row[0] <= 95 * -score][:3]
            want += [(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(window, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_no_vectors_give_no_negatives(spark):
    empty = spark.createDataFrame([], "key long, kind long, v array<double>")
    assert hard_negatives.hard_negatives(hard_negatives.whole_vectors(empty, "key", F.col("kind"), "v"), F.lit(True)).isEmpty()
