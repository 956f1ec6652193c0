"""How far the sources of a language differ in their words.

Terms are runs of letters, with A-Z in lower case; every character beyond ASCII
counts as a letter. A term is kept for a language if at least ``min_docs`` of its
documents have it. Each source, and the language as a whole, gives every kept term
a share in billionths, with one occurrence added to each count. The audit reports
how much each source's shares diverge from those of every other source, and which
terms set a source apart from its language. All arithmetic is on whole numbers.

Text is moved late:

1. Each task counts the terms of its documents and stores them beside their counts.
2. Counts are added up by a 64-bit digest of the term; these shuffles carry numbers,
   not terms.
3. The smallest and the greatest term of every digest show whether two terms share
   it. Such terms are numbered, and count apart from then on.
4. Only the reported terms get their text back.

Shares of two sources meet in blocks of terms, one column per source. The work grows
with the square of the number of sources of a language, as the report itself does.

Defined results: missing texts, languages and sources count as ``''``; a source
without terms, or a language without kept ones, is still reported (with a divergence
of 0 where no term is kept); repeated rows count each time; texts are read piece by
piece, so their length isn't limited; an empty table gives no rows; extra columns are
ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwarehouse.llm.tables import read_table, staged

PIECE = 1 << 20  # bytes of a text that are split at once
HELD = 400_000  # distinct terms that a task counts before it hands them on
CELLS = 200_000  # shares that meet in one block
TERM = ["digest", "split"]

# Letters stay (A-Z in lower case), bytes beyond ASCII too; everything else parts terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    data, at = text.encode("utf-8", "surrogatepass").translate(_LETTERS), 0
    while at < len(data):
        until = data.find(b" ", at + PIECE)
        until = len(data) if until < 0 else until
        yield data[at:until].split()
        at = until


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            total, docs = tallies.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for found in terms(text):
                total.update(found)
                seen.update(found)
            docs.update(seen)
            if sum(len(t) for t, _ in tallies.values()) > HELD:
                yield from _emptied(tallies)
    yield from _emptied(tallies)


def _emptied(tallies: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (total, docs) in tallies.items():
        found = [b"", *total]  # the empty term shows that the source exists
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
            pa.array(found, pa.binary()).cast(pa.string()), pa.array([0, *total.values()], pa.int64()),
            pa.array([0, *(docs[t] for t in total)], pa.int64())], names=["lang", "source", "term", "n", "docs"])
    tallies.clear()


def _share(n: Column, total: Column, terms_: Column) -> Column:
    """The share of a term with ``n`` of ``total`` occurrences, in billionths, plus 1."""
    top = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    return 1 + F.call_function("div", top, (total + terms_).cast("decimal(20,0)"))


def _apart(counted: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``counted`` with ``digest`` and ``split``, which tell all terms apart, and the text of each."""
    counted = counted.withColumn("digest", F.shiftrightunsigned(F.xxhash64("term"), 64 - bits))
    names = staged(counted.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    clashes = names.where("term <> last").select("digest")
    if clashes.isEmpty():
        return counted.withColumn("split", F.lit(0)), names.select("digest", F.lit(0).alias("split"), "term")
    numbered = (counted.join(clashes, "digest").select("digest", "term").distinct()
                .withColumn("split", F.row_number().over(Window.partitionBy("digest").orderBy("term"))))
    counted = staged(counted.join(numbered, ["digest", "term"], "left").withColumn("split", F.coalesce("split", F.lit(0))))
    return counted, counted.groupBy(*TERM).agg(F.min("term").alias("term"))


def _diverge(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Adds up, over one block of terms, how far each source lies from each other one."""
    names, absent = sources["source"].to_pylist(), sources["absent"].to_numpy()
    order = {s: i for i, s in enumerate(names)}
    keys = np.column_stack([shares[c].to_numpy().astype(np.int64) for c in TERM])
    rows = np.unique(keys, axis=0, return_inverse=True)[1].reshape(-1)
    table = np.tile(absent, (int(rows.max()) + 1 if len(rows) else 0, 1))
    table[rows, [order[s] for s in shares["source"].to_pylist()]] = shares["p"].to_numpy()
    out: list[tuple] = []
    for s, column in zip(names, table.T):
        gap = column[:, None] - table
        out += ((s, other, int(v)) for other, v in zip(names, (gap * gap // table).sum(axis=0)) if other != s)
    lang = sources["lang"][0].as_py() if len(sources) else ""
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "source": pa.array([r[0] for r in out], pa.string()),
                     "item": pa.array([r[1] for r in out], pa.string()), "value": pa.array([r[2] for r in out], pa.int64())})


def audit_sources(docs: DataFrame, min_docs: int = 3, top: int = 200, bits: int = 64) -> DataFrame:
    """Divergence between the sources of each language, and the terms that mark each source.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the item is
    another source, in part ``term`` one of the ``top`` terms that the source uses
    more than its language does. ``bits`` is the width of the digests.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    everything = staged(docs.select(*text).mapInArrow(_count, "lang string, source string, term string, n long, docs long"))
    counted, names = _apart(everything.where("term <> ''"), bits)
    counts = staged(counted.groupBy("lang", "source", *TERM).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))

    kept = (counts.groupBy("lang", *TERM).agg(F.sum("n").alias("all"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    counts = staged(counts.drop("docs").join(kept, ["lang", *TERM]))
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct(*TERM).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    widths = everything.groupBy("lang").agg(F.count_distinct("source").alias("sources"))
    groups = staged(everything.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").join(widths, "lang").fillna(0, ["total", "lang_total", "terms"])
                    .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / CELLS))))

    shares = counts.join(groups, ["lang", "source"]).withColumns({
        "p": _share(F.col("n"), F.col("total"), F.col("terms")),
        "q": _share(F.col("all"), F.col("lang_total"), F.col("terms")),
        "block": F.pmod("digest", "blocks")})
    present = groups.select("lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                            F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(1).alias("absent"))
    pairs = (shares.select("lang", "block", "source", *TERM, "p").groupBy("lang", "block").cogroup(present.groupBy("lang", "block"))
             .applyInArrow(_diverge, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    by_name = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    gap = F.col("p") - F.col("q")
    marked = (shares.where("p > q").select("lang", "source", *TERM, F.call_function("div", gap * gap, F.col("q")).alias("value"))
              .withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)  # equal values stay until the text is back
              .join(names, TERM).withColumnRenamed("term", "item")
              .withColumn("rank", F.row_number().over(by_name)).where(F.col("rank") <= top))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(by_name)).select(*columns)
            .unionByName(marked.withColumn("part", F.lit("term")).select(*columns)))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all ``documents``."""
    return audit_sources(read_table(spark, folder, "documents"))
