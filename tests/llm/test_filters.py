"""Quality rules, deduplication and mixing against brute force on small odd tables."""

from __future__ import annotations

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import exact_dedup, line_dedup, near_dedup, quality_rules, source_mix
from demandcast.llm.components import components
from demandcast.llm.tables import store
from tests.llm.samples import LOWER, SCHEMA, WORD, frame, rows, shingles

BLANKS = " \t\n\x0b\f\r"


def test_quality_measures_equal_brute_force(spark):
    docs = rows()
    found = quality_rules.measure(frame(spark, docs)).select("document.doc_id", *quality_rules.MEASURES).collect()
    for row in found:
        text = docs[row.doc_id][1] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
        assert tuple(row)[1:] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
    assert len(found) == len(docs)


def test_small_hosts_are_shrunk_and_clean_documents_of_bad_hosts_stay(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    table = [(i, clean, f"host{i % 20}", "", "", "", "") for i in range(400)]
    table += [(1000 + i, "too short", "junk", "", "", "", "") for i in range(300)]
    table += [(2000, "too short", "tiny", "", "", "", ""), (2001, clean, "junk", "", "", "", ""),
              (2002, "just eleven words stand here and they are all quite different", "junk", "", "", "", ""),
              (2003, "just eleven words stand here and they are all quite different", "host1", "", "", "", "")]
    judged = quality_rules.judge(quality_rules.with_host(quality_rules.measure(frame(spark, table))))
    hosts = {r.host: r for r in judged.select("host", "host_rate", "distrusted").distinct().collect()}
    assert hosts["junk"].distrusted and not hosts["host1"].distrusted
    assert 0 < hosts["tiny"].host_rate < 1
    kept = quality_rules.kept_documents(frame(spark, table))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(400)) <= ids and 2001 in ids and 2003 in ids and 2002 not in ids and 1000 not in ids


def test_exact_groups_equal_brute_force(spark):
    docs = rows()
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in docs:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id))
    want = {i: (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).digest()) for bare, g in groups.items() for _, i in g}
    runs = store(exact_dedup.digests(frame(spark, docs)), "digests")
    for fan_in in (2, 16):
        assert {r.doc_id: (*r[:4], bytes(r.digest)) for r in exact_dedup.groups(runs, fan_in).collect()} == want
    twice = frame(spark, docs + docs[:5])
    assert sorted(r.doc_id for r in exact_dedup.kept_documents(twice).collect()) == sorted(i for i in want if want[i][3])


@pytest.mark.parametrize("job", [exact_dedup.kept_documents, near_dedup.kept_documents])
def test_a_repeated_id_does_not_drop_its_other_text(spark, job):
    copied, unique, other, nameless = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    texts = [(1, copied), (2, copied), (2, unique), (2, unique), (3, other), (None, nameless)]
    kept = job(frame(spark, [(i, text, "", "", "", "", "") for i, text in texts]))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, copied), (2, unique), (3, other), (None, nameless)} and kept.count() == 4


@pytest.mark.parametrize("batches", [1, 6])
def test_frequent_lines_equal_brute_force(spark, batches):
    docs = rows()
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    counts = collections.Counter(k for _, text, *_ in docs for k in {key(line) for line in (text or "").split("\n")} if k)
    got = {r.doc_id: tuple(r) for r in line_dedup.drop_frequent_lines(frame(spark, docs), 10, batches).collect()}
    for doc_id, text, *_ in docs:
        lines = (text or "").split("\n")
        stay = [line for line in lines if counts.get(key(line), 0) < 10]
        assert got[doc_id] == (doc_id, "\n".join(stay), len(lines), len(lines) - len(stay))
    assert sum(r[3] for r in got.values()) >= 12


def test_near_duplicates_equal_brute_force(spark):
    docs = rows()
    sets = {i: shingles(text) for i, text, *_ in docs}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    got = {r.doc_id: tuple(r) for r in near_dedup.near_duplicates(frame(spark, docs)).collect()}
    assert got == {i: (i, len(s), part[i], part[i] == i) for i, s in sets.items()}
    assert len(set(part.values())) < len(part) - 10


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.id: r.component for r in components(chain).collect()} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_mix_reaches_target_shares_and_repeats_itself(spark):
    table = [(i, "some text " * 5, "big" if i % 10 else "small", "", "", "", "") for i in range(6000)]
    mixed = source_mix.mix(frame(spark, table), {"big": 1.0, "small": 1.0}).select("document.doc_id", "document.source", "copy")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts["small"] - 3000) < 250
    again = source_mix.mix(frame(spark, table), {"big": 1.0, "small": 1.0}).select("document.doc_id", "copy")
    assert sorted(again.collect()) == sorted(mixed.select("doc_id", "copy").collect())


def test_large_rates_are_drawn_with_the_right_mean_and_spread(spark):
    table = [(i, "text", "one", "", "", "", "") for i in range(2000)]
    counts = [r[1] for r in source_mix.mix(frame(spark, table), epochs=40).groupBy("document.doc_id").count().collect()]
    mean = sum(counts) / 2000
    assert abs(mean - 40) < 1 and 30 < sum((c - mean) ** 2 for c in counts) / 2000 < 50


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (quality_rules.kept_documents, exact_dedup.kept_documents, near_dedup.kept_documents, source_mix.mixed_documents,
                line_dedup.drop_frequent_lines):
        assert job(empty).count() == 0


def test_parities_never_differ_in_more_bits_than_the_sets_do():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, size * 2, size, dtype=np.uint64)) for size in (1, 5, 5, 90, 100, 3000, 4000)]
    words = near_dedup.parities(sets).view(np.uint64)
    for i, a in enumerate(sets):
        assert not np.bitwise_count(words[i] ^ words[i]).any()
        for j, b in enumerate(sets):
            assert np.bitwise_count(words[i] ^ words[j]).sum() <= len(np.setxor1d(a, b))


def test_copies_follow_the_inverted_distribution(spark):
    rates = spark.createDataFrame([(i, float(rate)) for i, rate in enumerate([0.0, 0.3, 1.0, 7.5, 16.0] * 40)], "doc_id long, rate double")
    drawn = source_mix.with_distribution(rates).select("rate", source_mix.copies(3).alias("n"), F.expr("(shiftrightunsigned(xxhash64(doc_id, 1, 3L), 11) + 0.5D) * power(2D, -53)").alias("point"))
    for row in drawn.collect():
        n, term = 0, math.exp(-row.rate)
        below = term
        while row.point >= below:
            n += 1
            term *= row.rate / n
            below += term
        assert row.n == n


def test_columns_of_the_mix_give_way_to_those_of_the_documents(spark):
    mixed = source_mix.flat(source_mix.mix(frame(spark, rows()), epochs=2))
    assert mixed.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "copy_", "rate_"]
    assert {(r.copy, r.rate) for r in store(mixed, "flat").collect()} == {("c", "r")}
