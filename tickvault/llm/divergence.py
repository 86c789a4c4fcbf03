"""How far the sources of each language differ from one another in the words they use.

Every source gives each term of its language's vocabulary a share in parts per 10^9. The distance of
two sources is the sum of the differences of their shares over the whole vocabulary. To add
these up, the vocabulary is dealt into blocks. In a block the terms are reordered so that equal
counts stand together, each source's column of counts is run-length encoded, and for each pair of sources the
runs are intersected: one difference, times the length of the common run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickvault.llm.tables import keep
from tickvault.session import read_table

#: A vocabulary holds the terms that occur in so many documents of its language.
LEAST_DOCUMENTS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Added to every count, so that no share is zero.
SMOOTHING = 5
PARTS = 10**9

#: Different terms that a task gathers before it hands on their counts.
TERMS_HELD = 1 << 20
#: Counts (terms times sources) that one block of a vocabulary holds.
BLOCK_COUNTS = 1 << 16

#: Lower case for A-Z, and a space for every other ASCII character but letters.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, source and term of a task's texts: occurrences, and documents with it.

    Each language and source also comes once or more with a null term, even without texts.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            terms = pa.array([None, *counts], pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms]
            for numbers in (counts, documents):
                columns.append(pa.array([0, *map(numbers.__getitem__, counts)], pa.int64()))
            yield pa.record_batch(columns, ["lang", "source", "term", "n", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            counts, documents = held.setdefault((lang, source), (Counter(), Counter()))
            terms = text.cast(pa.binary()).as_py().translate(TERM_BYTES).split()
            size -= len(counts)
            counts.update(terms)
            documents.update({*terms})
            size += len(counts)
            if size >= TERMS_HELD:
                yield from hand_on()
                held, size = {}, 0
    yield from hand_on()


def share(n: Column, total: Column, vocabulary: Column) -> Column:
    """A term's share in parts per 10^9, at least 1; decimals keep every step exact."""
    whole = F.lit(PARTS) * (n.cast("decimal(20,0)") + SMOOTHING)
    return F.call_function("div", whole, (total + SMOOTHING * vocabulary).cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
    """``share`` of an array, as a long division by three digits at a time: no step exceeds 64 bits."""
    divisor = total + SMOOTHING * vocabulary
    result, rest = np.divmod(counts + SMOOTHING, divisor)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, divisor)
        result = result * 1000 + digits
    return result + 1


def block_distances(block: pa.Table) -> pa.Table:
    """Each pair of sources with the sum of their differences over one block's terms.

    Rows without a term hold a source's ``total``.
    """
    rows = block.to_pandas()
    groups = rows[rows["term"].isna()].sort_values("total")
    sources, terms = groups["source"].tolist(), rows[rows["term"].notna()]
    vocabulary = int(rows["vocabulary"].iloc[0])
    codes, names = terms["term"].factorize()
    counts = np.zeros((len(sources), len(names)), np.int64)
    number = {source: i for i, source in enumerate(sources)}
    counts[terms["source"].map(number).to_numpy(np.int64), codes] = terms["n"]
    if len(names):
        # Small sources come first: their few different counts make the longest runs.
        counts = counts[:, np.lexsort(counts[::-1])]
    columns = []
    for row, total in zip(counts, groups["total"].tolist()):
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        columns.append((starts, shares(row[starts], total, vocabulary) if len(names) else starts))
    found = []
    for a, (starts, own) in enumerate(columns):
        for b, (other_starts, other) in enumerate(columns[:a]):
            bounds = np.union1d(starts, other_starts)
            lengths = np.diff(bounds, append=len(names))
            left = own[np.searchsorted(starts, bounds, "right") - 1]
            right = other[np.searchsorted(other_starts, bounds, "right") - 1]
            value = int((np.abs(left - right) * lengths).sum())
            found += [(sources[a], sources[b], value), (sources[b], sources[a], value)]
    columns = [*zip(*found)] or [[], [], []]
    arrays = [pa.repeat(rows["lang"].iloc[0], len(found)), *map(pa.array, columns[:2], [pa.string()] * 2)]
    return pa.table([*arrays, pa.array(columns[2], pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Compare the word use of the sources of each language in ``docs`` (text, lang, source).

    Returns lang, source, part, item, value and rank. In part ``pair`` the items are the language's other sources, by
    their distance. In part ``term`` they are the ``top_terms`` terms that the source uses more than its
    language does, by how much more. Rank 1 has the highest value, and ties go to the smaller item.
    Terms are runs of letters and non-ASCII characters; those in fewer than
    ``least_documents`` documents of a language don't count. Null texts, languages and sources are empty ones,
    repeated rows count each time, and a language without vocabulary has distances of 0.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = texts.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
    of_term = Window.partitionBy("lang", "term")
    counts = keep(
        parts.repartition("lang", "term")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumns({"lang_n": F.sum("n").over(of_term), "lang_documents": F.sum("documents").over(of_term)})
        .where(F.col("term").isNull() | (F.col("lang_documents") >= least_documents))
        .select("lang", "source", "term", "n", "lang_n")
    )
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("vocabulary"), F.count_distinct("source").alias("sources"))
        .withColumn("blocks", F.greatest(F.ceil(F.col("vocabulary") * F.col("sources") / BLOCK_COUNTS), F.lit(1)))
    )
    known = keep(groups.join(languages, "lang"))
    terms = counts.where("term is not null").join(known, ["lang", "source"])

    columns = ["lang", "block", "source", "term", "n", "total", "vocabulary"]
    blocks = terms.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).select(columns).union(
        known.withColumns({"term": F.lit(None).cast("string"), "n": F.lit(0).cast("long")})
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(columns)
    )
    distances = blocks.groupBy("lang", "block").applyInArrow(block_distances, "lang string, source string, item string, value long")
    pairs = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    excess = share(F.col("n"), F.col("total"), F.col("vocabulary")) - share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary"))
    preferred = terms.where("n > 0").select("lang", "source", F.col("term").alias("item"), excess.alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    preferred = preferred.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(preferred)
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def compared_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of the documents, and the terms that set each apart."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
