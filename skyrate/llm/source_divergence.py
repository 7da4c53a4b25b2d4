"""Source divergence audit: how far the vocabularies of a language's sources lie apart.

Each source is a row and each term a column of a count matrix that is mostly
zero. The matrix is cut into blocks; in each a quadtree marks which quadrants
hold a count. All pairs of sources go down the tree together: where neither
has a count, the whole quadrant costs the same for every term and is priced at
once; only what remains is compared term by term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrate.llm.staging import staged
from skyrate.llm.tokens import small_batches

MIN_DOCUMENTS = 10  # that hold a term of a language
SCALE = 1_000_000_000  # probabilities are whole numbers of this fraction
TOP_TERMS = 10
K = 2  # a quadrant is cut into K x K
ROW_BLOCK = 64  # sources
COLUMN_BLOCK = 16_384  # terms
SLICE = 256  # columns under one tree
HELD_TERMS = 200_000  # that a task counts before it passes them on
SPACE = ord(" ")
# ASCII letters in lower case and all other characters make terms; the rest of ASCII separates them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else SPACE for b in range(256)).lower()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the documents ``docs`` that hold it, summed within a task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences: dict[tuple, Counter] = {}
        documents: dict[tuple, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in occurrences.items():
                held = documents[lang, source]
                columns = [[lang] * len(terms), [source] * len(terms), [t.decode() for t in terms], list(terms.values()), [held[t] for t in terms]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)], ["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        for batch in small_batches(batches, "text"):
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                terms = text.encode().translate(TERM_BYTES).split()
                if terms:
                    occurrences.setdefault((lang, source), Counter()).update(terms)
                    documents.setdefault((lang, source), Counter()).update(set(terms))
            if sum(map(len, occurrences.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    parts = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed probability of a term as a whole number, from its count, the sum of counts and the number of terms."""
    up = (count + 2).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    down = total.cast("decimal(19,0)") + 2 * terms.cast("decimal(19,0)")
    return 1 + F.call_function("div", up, down)


def difference(p, q):
    """The rounded-down share of two prices in their divergence."""
    return (p - q) * (p - q) // (p + q)


def quadtree(seen: np.ndarray) -> list[np.ndarray]:
    """For each level, from single cells up to the whole square, which quadrants hold a count."""
    levels = [seen]
    while len(levels[-1]) > 1:
        side = len(levels[-1]) // K
        levels.append(levels[-1].reshape(side, K, side, K).any(axis=(1, 3)))
    return levels


def compare_rows(prices: np.ndarray, seen: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """For rows g < h the sum of ``difference`` over all columns.

    ``prices`` and ``seen`` are rows x columns: each cell's price, and whether
    it has a count. ``zero`` is each row's price of no count.
    """
    rows, columns = prices.shape
    side = 1
    while side < max(rows, min(columns, SLICE)):
        side *= K
    total = np.zeros((rows, rows), np.int64)
    blank = np.zeros((side, side), np.int64)  # columns without a count in either row
    steps = np.stack(np.meshgrid(*[np.arange(K)] * 3, indexing="ij"), -1).reshape(-1, 3)
    for left in range(0, columns, side):
        here = min(side, columns - left)
        cells = np.zeros((side, side), bool)
        cells[:rows, :here] = seen[:, left : left + here]
        levels = quadtree(cells)
        nodes = np.zeros((1, 3), np.int64)  # two row quadrants and a column quadrant
        for level in range(len(levels) - 1, -1, -1):
            width = K**level
            a, b, c = nodes.T
            empty = ~(levels[level][a, c] | levels[level][b, c])
            uniform = np.zeros((side // width, side // width), np.int64)
            np.add.at(uniform, (a[empty], b[empty]), np.minimum(width, here - c[empty] * width))
            blank += np.kron(uniform, np.ones((width, width), np.int64))
            nodes = nodes[~empty]
            if level:
                nodes = (nodes[:, None] * K + steps).reshape(-1, 3)
                corner = nodes * (width // K)
                nodes = nodes[(nodes[:, 0] <= nodes[:, 1]) & (corner[:, 1] < rows) & (corner[:, 2] < here)]
        a, b, c = nodes[nodes[:, 0] < nodes[:, 1]].T
        np.add.at(total, (a, b), difference(prices[a, left + c], prices[b, left + c]))
    return total + blank[:rows, :rows] * difference(zero[:, None], zero[None, :])


def pair_divergence(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every ordered pair of sources of a language.

    ``entries`` has the price ``p`` of every term that a source holds,
    ``groups`` the price ``zero`` of the others and the language's numbers of
    ``terms`` and ``sources``.
    """
    row_blocks = F.ceil(F.col("sources") / ROW_BLOCK).cast("int")
    column_blocks = F.greatest(F.ceil(F.col("terms") / COLUMN_BLOCK), F.lit(1)).cast("int")
    placed = groups.withColumns({"rows": row_blocks, "columns": column_blocks}).withColumn("row", F.pmod(F.xxhash64("source"), "rows").cast("int"))
    cells = entries.join(placed.select("lang", "source", "rows", "columns", "row"), ["lang", "source"])
    cells = cells.select("lang", "source", "rows", "row", F.pmod(F.xxhash64("term"), "columns").cast("int").alias("column"), "term", "p")
    # Every source also gives each block its price of no count.
    margins = placed.select("lang", "source", "rows", "row", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), F.lit(None).cast("string").alias("term"), F.col("zero").alias("p"))
    both = cells.unionByName(margins).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)))
    both = both.select("lang", F.least("row", "other").alias("above"), F.greatest("row", "other").alias("below"), "row", "column", "source", "term", "p")

    def compare(table: pa.Table) -> pa.Table:
        margin = pa.compute.is_null(table["term"])
        edge, cell = table.filter(margin), table.filter(pa.compute.invert(margin))
        names = edge["source"].to_pylist()
        number = {s: i for i, s in enumerate(names)}
        block = np.array(edge["row"].to_pylist())
        zero = edge["p"].to_numpy().astype(np.int64)
        terms = cell["term"].combine_chunks().dictionary_encode()
        row = np.fromiter(map(number.__getitem__, cell["source"].to_pylist()), np.int64, len(cell))
        column = np.asarray(terms.indices, np.int64)
        seen = np.zeros((len(names), len(terms.dictionary)), bool)
        prices = np.repeat(zero[:, None], seen.shape[1], axis=1)
        seen[row, column] = True
        prices[row, column] = cell["p"].to_numpy()
        value = compare_rows(prices, seen, zero)
        g, h = np.triu_indices(len(names), 1)
        if table["above"][0] != table["below"][0]:  # pairs within one block are compared where it meets itself
            across = block[g] != block[h]
            g, h = g[across], h[across]
        source = pa.array(names, pa.string())
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(g), pa.string()), "source": source.take(pa.array(g)), "item": source.take(pa.array(h)),
            "value": value[g, h], "columns": np.full(len(g), seen.shape[1], np.int64),
        })

    parts = both.groupBy("lang", "above", "below", "column").applyInArrow(compare, "lang string, source string, item string, value long, columns long")
    sums = parts.select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"), "value", "columns")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("columns").alias("columns"))
    sides = groups.select("lang", "source", "zero", "terms")
    sums = sums.join(sides, ["lang", "source"]).join(sides.select("lang", F.col("source").alias("item"), F.col("zero").alias("other")), ["lang", "item"])
    rest = (F.col("terms") - F.col("columns")) * F.expr("(zero - other) * (zero - other) div (zero + other)")
    sums = sums.select("lang", "source", "item", (F.col("value") + rest).alias("value"))
    return sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """For each (lang, source): its divergence from every other source, and the terms that set it apart from its language.

    Returns lang, source, part (``pair`` or ``term``), item, value and rank.
    Needs lang, source and text; nulls count as empty text and other columns
    are ignored. Terms in fewer than ``MIN_DOCUMENTS`` documents of the
    language are left out. Sources without terms take part; with no document
    the result is empty.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = staged(term_counts(docs), "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all")).where(F.col("docs") >= MIN_DOCUMENTS).drop("docs")
    counts = staged(counts.drop("docs").join(kept, ["lang", "term"]), "kept_terms")
    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct()
    groups = groups.join(groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")), "lang")
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    some = F.when(F.col("terms") > 0, price(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    groups = staged(groups.withColumn("zero", some), "sources")
    entries = counts.join(groups, ["lang", "source"]).withColumns({
        "p": price(F.col("n"), F.col("total"), F.col("terms")), "q": price(F.col("all"), F.col("lang_total"), F.col("terms")),
    })
    entries = staged(entries.select("lang", "source", "term", "p", "q"), "term_prices")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_divergence(entries.drop("q"), groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    terms = entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return pairs.unionByName(terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= TOP_TERMS))


def audit_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """The audit of all documents of the table."""
    return audit_sources(spark.read.parquet(f"{input_dir}/documents.parquet"))
