"""How the sources of a language differ in their words: from each other, and word by word from the whole.

Every source's share of each word is compared with another's in integer arithmetic.  Words are never
compared one by one: those that a source and its language have equally often form a cell, whose value
is worked out once.  Cells are ranked by value and by how many words stand before them, so only the
cells that reach the report are turned back into words, in UTF-8 order within equal values.

Defined cases: null text, language or source is the empty string; repeated rows count each time; texts
are read whole, however long; a source without words still gets its pairs, with value 0 if its language
keeps no word at all; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.tables import BROADCAST_ROWS, store

#: A word needs so many documents of its language, and so many words are reported for each source.
LEAST_DOCS, TOP_WORDS = 3, 200
#: Shares are parts of a thousand million, each count raised by one.
PARTS = 1_000_000_000
#: Words whose counts a task holds before it passes them on.
HELD_WORDS = 400_000

#: Maps bytes of UTF-8 text: A-Z to lower case, other ASCII characters to a space, the rest to themselves.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word per language and source, summed over parts of a partition."""
    counts, docs = {}, {}

    def rows(group: tuple[str, str]) -> pa.RecordBatch:
        found, spread = counts.pop(group), docs.pop(group)
        return pa.RecordBatch.from_arrays([pa.array([value] * len(found), pa.string()) for value in group] + [
            pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()), pa.array(map(spread.__getitem__, found), pa.int64())],
            ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            words = Counter(text.encode().translate(LETTERS).split())
            group = (lang, source)
            counts.setdefault(group, Counter()).update(words)
            docs.setdefault(group, Counter()).update(words.keys())
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from map(rows, list(counts))
    yield from map(rows, list(counts))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often each source has a word, and in how many documents."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> str:
    """SQL for a word's share, 1 + floor(PARTS * (count + 1) / total), exactly; totals include the raised counts."""
    return f"(1 + (cast({PARTS} as decimal(38, 0)) * ({count} + 1)) div {total})"


def difference(p: str, q: str) -> str:
    """SQL for floor((p - q)^2 / q)."""
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def kept_words(counts: DataFrame) -> DataFrame:
    """``lang, term, lang_n, sources`` of the words in enough documents of their language; ``sources`` lists ``source, n``."""
    found = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return found.where(F.col("docs") >= LEAST_DOCS).drop("docs")


def source_totals(docs: DataFrame, words: DataFrame) -> DataFrame:
    """One row per language and source: ``words`` kept in the language, and the totals that shares are taken of."""
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("words"), F.sum("lang_n").alias("lang_total"))
    sources = words.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    joined = groups.join(langs, "lang", "left").join(sources, ["lang", "source"], "left").fillna(0)
    return joined.select("lang", "source", "words", (F.col("lang_total") + F.col("words")).alias("lang_total"), (F.col("total") + F.col("words")).alias("total"))


def telling_words(words: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, item, value, rank`` of the words that each source has more often than its language, most telling first."""
    group = ["lang", "source"]
    found = words.select("lang", "term", "lang_n", F.inline("sources"))
    cells = found.groupBy(*group, "n", "lang_n").agg(F.count(F.lit(1)).alias("many")).join(totals, group)
    cells = cells.select(*group, "n", "lang_n", "many", F.expr(share("n", "total")).alias("p"), F.expr(share("lang_n", "lang_total")).alias("q"))
    cells = store(cells.where("p > q").withColumn("value", F.expr(difference("p", "q"))).drop("p", "q"), "word-cells")
    # Every value stands for a word at least, so no more values than words can reach the report.
    best = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = cells.groupBy(*group, "value").agg(F.sum("many").alias("many")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= TOP_WORDS)
    before = F.sum("many").over(best.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("many")
    values = values.withColumn("before", before).where(F.col("before") < TOP_WORDS)
    reached = store(cells.join(F.broadcast(values.select(*group, "value", "before")), [*group, "value"]).drop("many"), "reached-cells")
    if reached.count() <= BROADCAST_ROWS:
        reached = F.broadcast(reached)
    alike = Window.partitionBy(*group, "value").orderBy("term")
    listed = found.join(reached, [*group, "n", "lang_n"]).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= TOP_WORDS)
    return listed.select(*group, F.col("term").alias("item"), "value", (F.col("before") + F.col("place")).alias("rank")).where(F.col("rank") <= TOP_WORDS)


def source_distances(words: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, source, item, value, rank``: every other source of the language, the most different first.

    The sum runs over all kept words.  Words that both sources have are counted by cell; what the words of
    one source alone and of neither add follows from each source's own cells, by inclusion and exclusion.
    """
    name = lambda side: [F.col("lang"), *[F.col(c).alias(f"{c}_{side}") for c in ("source", "total")]]
    a, b = totals.where("words > 0").select(*name("a")), totals.where("words > 0").select(*name("b"))
    p, q, p0, q0 = share("n_a", "total_a"), share("n_b", "total_b"), share("0", "total_a"), share("0", "total_b")
    shared = words.select("lang", F.inline("sources").alias("source_a", "n_a"), "sources").select("lang", "source_a", "n_a", F.inline("sources").alias("source_b", "n_b"))
    shared = shared.where("source_a < source_b").groupBy("lang", "source_a", "source_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("many"))
    shared = shared.join(a, ["lang", "source_a"]).join(b, ["lang", "source_b"]).select(
        "lang", "source_a", "source_b", "many", *[F.expr(e).alias(c) for e, c in ((p, "p"), (q, "q"), (p0, "p0"), (q0, "q0"))])
    both = lambda p, q, p0, q0: F.expr(f"sum(many * ({difference(p, q)} - {difference(p, q0)} - {difference(p0, q)} + {difference(p0, q0)}))")
    shared = shared.groupBy("lang", "source_a", "source_b").agg(both("p", "q", "p0", "q0").alias("there"), both("q", "p", "q0", "p0").alias("back"))
    shared = shared.select("lang", F.inline(F.array(F.struct("source_a", "source_b", F.col("there").alias("value")),
                                                    F.struct(F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), F.col("back").alias("value")))))
    own = store(words.select("lang", F.inline("sources")).groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("many")), "source-cells")
    pairs = a.join(b, "lang").where("source_a != source_b")
    side = lambda s: own.select("lang", F.col("source").alias(f"source_{s}"), F.col("n").alias(f"n_{s}"), "many")
    one = pairs.join(side("a"), ["lang", "source_a"]).select("lang", "source_a", "source_b", F.expr(f"many * ({difference(p, q0)} - {difference(p0, q0)})").alias("value"))
    other = pairs.join(side("b"), ["lang", "source_b"]).select("lang", "source_a", "source_b", F.expr(f"many * ({difference(p0, q)} - {difference(p0, q0)})").alias("value"))
    neither = totals.select(*name("a"), "words").join(totals.select(*name("b")), "lang").where("source_a != source_b").select(
        "lang", "source_a", "source_b", F.expr(f"case when words > 0 then words * {difference(p0, q0)} else 0 end").alias("value"))
    parts = [part.groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value")) for part in (one, other, neither)]
    summed = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(shared).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source_a").orderBy(F.desc("value"), "source_b")
    return summed.select("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item"), "value", F.row_number().over(order).alias("rank"))


def audit(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: part ``pair`` has the other sources, part ``term`` the most telling words."""
    words = store(kept_words(word_counts(docs)), "kept-words")
    totals = store(source_totals(docs, words), "source-totals")
    columns = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.col("rank").cast("int").alias("rank"))
    return columns(source_distances(words, totals), "pair").unionByName(columns(telling_words(words, totals), "term"))


#: The same report in DuckDB's SQL, over a view ``documents``; every word is compared on its own.
AUDIT_SQL = """
with docs as (select doc_id, coalesce(lang, '') lang, coalesce(source, '') source, coalesce("text", '') t from documents),
tokens as (select doc_id, lang, source, unnest(regexp_extract_all(
    translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) term from docs),
kept as (select lang, term, count(*) n from tokens group by all having count(distinct doc_id) >= 3),
groups as (select distinct lang, source from docs),
counts as (select g.lang, g.source, k.term, k.n lang_n, coalesce(c.n, 0) n from groups g join kept k using (lang)
    left join (select lang, source, term, count(*) n from tokens group by all) c using (lang, source, term)),
shares as (select *, 1 + (1000000000 * (n + 1)::hugeint) // (sum(n) over g + count(*) over g) p,
    1 + (1000000000 * (lang_n + 1)::hugeint) // (sum(lang_n) over g + count(*) over g) q
    from counts window g as (partition by lang, source)),
pairs as (select a.lang, a.source, b.source item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) value
    from groups a join groups b on a.lang = b.lang and a.source <> b.source
    left join shares x on x.lang = a.lang and x.source = a.source
    left join shares y on y.lang = b.lang and y.source = b.source and y.term = x.term group by all),
terms as (select lang, source, term item, (p - q) * (p - q) // q value from shares where n > 0 and p > q),
ranked as (select 'pair' part, *, row_number() over (partition by lang, source order by value desc, item) rank from pairs
    union all select 'term', *, row_number() over (partition by lang, source order by value desc, item) from terms)
select lang, source, part, item, value::bigint value, rank::int rank from ranked where part = 'pair' or rank <= 200
"""
