"""Audits how far the sources of a language differ in the words they use.

Each document becomes a sparse vector of term counts. The vectors are summed by language and source,
terms in too few documents of their language are left out, and every source's share of each remaining
term is compared with the shares in the other sources and in the whole language. All arithmetic is in
integers, in units of 10^-9, so results don't depend on the order of additions.

The vocabulary is a table that is spread over the cluster, because it grows with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelstats.llm.frames import as_bytes
from reelstats.llm.terms import term_table, terms_in_parts
from reelstats.session import stored

TERMS = term_table(digits=False)
#: Document vectors are summed in a task until they hold so many numbers.
SUM_AT_ONCE = 4_000_000
#: Numbers compared at once.
COMPARE_AT_ONCE = 4_000_000

COUNTS = "lang string, source string, term string, count long, docs long"


class Numbering(dict):
    """Numbers terms in the order in which they are first asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def document_vector(text: bytes, numbers: Numbering) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the terms in ``text``, and how often each occurs."""
    parts = [np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)) for terms in terms_in_parts(text, TERMS)]
    return np.unique(np.concatenate(parts or [np.zeros(0, np.int64)]), return_counts=True)


def summed_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over language, source and text: the sums of the documents' vectors by language and source."""
    numbers, groups, owners, vectors, size = Numbering(), Numbering(), [], [], 0

    def sums() -> pa.RecordBatch:
        terms, counts = (np.concatenate(part) for part in zip(*vectors, strict=True))
        group = np.repeat(owners, [len(vector[0]) for vector in vectors])
        keys, place, docs = np.unique(group * len(numbers) + terms, return_inverse=True, return_counts=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, counts)
        of_group, of_term = np.divmod(keys, max(1, len(numbers)))
        names = [pa.array(column, pa.string()).take(pa.array(of_group)) for column in zip(*groups, strict=True)]
        term = pa.array(list(numbers), pa.binary()).cast(pa.string()).take(pa.array(of_term))
        return pa.RecordBatch.from_arrays([*names, term, pa.array(total), pa.array(docs)], ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
        for lang, source, text in zip(langs, sources, as_bytes(batch.column(2)), strict=True):
            owners.append(groups[lang, source])
            vectors.append(document_vector(text, numbers))
            size += len(vectors[-1][0])
            if size >= SUM_AT_ONCE:
                yield sums()
                numbers, groups, owners, vectors, size = Numbering(), Numbering(), [], [], 0
    if size:
        yield sums()


def share(count: Column, total: Column) -> Column:
    """``1 + floor(10^9 * count / total)`` in two steps, so that no product leaves 64 bits."""
    high = F.call_function("div", count * 100_000, total)
    return 1 + high * 10_000 + F.call_function("div", (count * 100_000 % total) * 10_000, total)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same as ``share`` for arrays."""
    high, rest = np.divmod(counts * 100_000, totals)
    return 1 + high * 10_000 + rest * 10_000 // totals


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)^2 / q)`` for arrays of whole numbers."""
    return (p - q) * (p - q) // q


def differences(names: list[str], totals: np.ndarray, sources: pa.ListArray, counts: np.ndarray) -> np.ndarray:
    """The summed difference of each pair of the sources ``names`` over some terms.

    ``sources`` lists where each term occurs and ``counts`` how often, one after another. Only these are
    compared with all sources; two sources that both lack a term differ alike whatever the term.
    """
    source = pc.index_in(sources.flatten(), pa.array(names)).to_numpy()
    order = np.argsort(source, kind="stable")
    term = np.repeat(np.arange(len(sources)), pc.list_value_length(sources).to_numpy())[order]
    source, counts = source[order], counts[order]
    absent, own = shares(np.ones_like(totals), totals), shares(counts + 1, totals[source])
    present = np.zeros((len(sources), len(names)))
    present[term, source] = 1
    table = np.tile(absent, (len(sources), 1))
    table[term, source] = own
    both = (present.T @ present).astype(np.int64)
    either = both.diagonal()[:, None] + both.diagonal() - both
    result = (len(sources) - either) * excess(absent[:, None], absent)
    found, first = np.unique(source, return_index=True)
    result[found] += np.add.reduceat(excess(own[:, None], table[term]), first)
    only_there = np.where(present[term] == 0, excess(absent, own[:, None]), 0)
    result[:, found] += np.add.reduceat(only_there, first).T
    return result


def compare_sources(sources: dict[str, tuple[list[str], np.ndarray]]):
    """A function for ``mapInArrow`` over terms (language, sources, counts): each pair's summed difference.

    ``sources`` holds each language's sources and their numbers of counts and terms, added up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                names, sizes = sources[lang]
                step = max(1, COMPARE_AT_ONCE // len(names) ** 2)
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    found = differences(names, sizes, part["sources"], part["counts"].flatten().to_numpy())
                    totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            names = sources[lang][0]
            for name, row in zip(names, total, strict=True):
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(names), "source": [name] * len(names), "item": names, "value": pa.array(row)}
                )

    return run


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source's words differ from those of its language: ``lang, source, part, item, value, rank``.

    Rows of part ``pair`` compare a source with each other source of its language (``item``), over all
    terms that at least ``min_docs`` documents of the language hold. Rows of part ``term`` list up to
    ``top_terms`` terms that the source uses more than its language does. A term's share in a source or
    language is ``p = 1 + floor(10^9 * (count + 1) / (all counts + number of terms))``, and ``p`` differs
    from ``q`` by ``floor((p - q)^2 / q)``. Ranks start at 1 with the highest value, equal ones by item.

    Null languages, sources and texts are empty ones; repeated rows count again; other columns of
    ``docs`` are not read; no documents give no rows. Sources without terms are compared as well. There
    is a row for each pair of a language's sources, so these are assumed to be few enough to be listed
    in each task; terms and documents are not.
    """
    names = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source")]
    summed = docs.select(*names, "text").mapInArrow(summed_vectors, COUNTS)
    # Dealt by term once; both groupings and the document count follow from it.
    by_source = summed.repartition("lang", "term").groupBy("lang", "term", "source")
    by_source = by_source.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    uses = F.collect_list(F.struct("source", "count")).alias("uses")
    terms = by_source.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"), uses)
    terms = stored(terms.where(F.col("docs") >= min_docs), "kept-terms")

    langs = terms.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count("*").alias("n_terms"))
    counts = terms.select("lang", "term", F.col("count").alias("lang_count"), F.inline("uses"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select(*names).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "lang_total", "n_terms"]), "source-totals")

    pairs = _pairs(terms, groups)
    p = share(F.col("count") + 1, F.col("total") + F.col("n_terms"))
    q = share(F.col("lang_count") + 1, F.col("lang_total") + F.col("n_terms"))
    more = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    more = more.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(more.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Each source with each other one of its language and their summed difference."""
    sources: dict[str, tuple[list, list]] = {}
    for lang, source, size in groups.select("lang", "source", F.col("total") + F.col("n_terms")).toLocalIterator():
        names, sizes = sources.setdefault(lang, ([], []))
        names.append(source)
        sizes.append(size)
    sources = {lang: (names, np.array(sizes)) for lang, (names, sizes) in sources.items()}
    uses = terms.select("lang", F.col("uses.source").alias("sources"), F.col("uses.count").alias("counts"))
    sums = uses.mapInArrow(compare_sources(sources), "lang string, source string, item string, value long")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = others.where("source != item").join(sums, ["lang", "source", "item"], "left")
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
