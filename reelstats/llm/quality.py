"""Document quality by histogram gradient-boosted trees over document statistics.

Trees are complete and stored as flat arrays, one row for each tree, so that numpy walks all trees for
all documents of a batch at once, level by level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from reelstats.llm.frames import as_numbers, per_row
from reelstats.session import stored

#: Labelled rows to learn from: a sample of about this many if there are more.
TRAINING_ROWS = 30_000
#: A document is good from this score on.
GOOD_SCORE = 0.3

UPPER, LOWER_CASE, DIGITS = range(65, 91), range(97, 123), range(48, 58)


def _bytes(*kinds) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for kind in kinds:
        chosen[list(kind)] = True
    return chosen


#: Shares of a text's bytes.
BYTE_SHARES = {
    "capitals": _bytes(UPPER),
    "small_letters": _bytes(LOWER_CASE),
    "digits": _bytes(DIGITS),
    "beyond_ascii": _bytes(range(128, 256)),
    "blanks": _bytes(b" "),
    "line_ends": _bytes(b"\n"),
    "sentence_signs": _bytes(b".,;:"),
    "exclamations": _bytes(b"!?"),
    "brackets": _bytes(b"()[]{}<>"),
    "bars": _bytes(b"|_=~/\\"),
    "symbols": _bytes(b"#$%&*@^+"),
}
BYTE_WEIGHTS = np.stack(list(BYTE_SHARES.values())).astype(float)
STATISTICS = [
    *BYTE_SHARES,
    "size",
    "words",
    "word_length",
    "distinct_words",
    "commonest_word",
    "capital_words",
    "one_letter_words",
    "line_length",
    "repeated_lines",
    "sentence_length",
    "byte_entropy",
]


def statistics(text: bytes) -> np.ndarray:
    """The document statistics of one whole text (UTF-8), in the order of ``STATISTICS``; zeros for an empty one."""
    if not text:
        return np.zeros(len(STATISTICS), np.float32)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    distinct, n = set(words), max(1, len(words))
    shares = counts[counts > 0] / len(text)
    sample = dict.fromkeys(distinct, 0)
    for word in words:
        sample[word] += 1
    return np.array(
        [
            *BYTE_WEIGHTS @ counts / len(text),
            np.log1p(len(text)),
            np.log1p(len(words)),
            len(text) / n,
            len(distinct) / n,
            max(sample.values(), default=0) / n,
            sum(map(bytes.isupper, words)) / n,
            sum(len(word) == 1 for word in words) / n,
            np.log1p(len(text) / max(1, len(lines))),
            1 - len(set(lines)) / max(1, len(lines)),
            len(words) / (1 + counts[46] + counts[33] + counts[63]),
            -(shares * np.log2(shares)).sum(),
        ],
        np.float32,
    )


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``i`` goes on to ``2 i + 1``, or ``2 i + 2`` above its threshold."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    leaf: np.ndarray  # trees x leaves
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        if not len(rows):
            return np.zeros(0)
        trees, inner = self.feature.shape
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), trees), int)
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - inner].sum(axis=1)))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    smoothing: float = 5.0,
) -> BoostedTrees:
    """Boosts trees on the log loss; each split is chosen from histograms of gradients over ``bins`` quantiles."""
    labels = labels.astype(float)
    mean = min(max(labels.mean() if len(labels) else 0.5, 1e-3), 1 - 1e-3)
    start, features, inner = float(np.log(mean / (1 - mean))), rows.shape[1], 2**depth - 1
    model = BoostedTrees(
        np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start
    )
    if len(np.unique(labels)) < 2:
        return model
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(features)], axis=1)
    places = binned + bins * np.arange(features)
    margin = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cells = ((node - first)[:, None] * (features * bins) + places).ravel()
            sums = [
                np.bincount(cells, np.repeat(x, features), width * features * bins).reshape(width, features, bins)
                for x in (gradient, curve)
            ]
            (left_g, left_h), (all_g, all_h) = [np.cumsum(x, 2) for x in sums], [x.sum(2, keepdims=True) for x in sums]
            gain = left_g**2 / (left_h + smoothing) + (all_g - left_g) ** 2 / (all_h - left_h + smoothing)
            gain = (gain - all_g**2 / (all_h + smoothing))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(width), best] > 1e-6
            model.feature[tree, first : first + width] = feature
            model.threshold[tree, first : first + width] = np.where(useful, edges[feature, cut], np.inf)
            chosen, at = model.feature[tree, node], np.arange(len(rows))
            node = 2 * node + 1 + (rows[at, chosen] > model.threshold[tree, node])
        leaf = node - inner
        model.leaf[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        margin += model.leaf[tree, leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``GOOD_SCORE`` on) for each row.

    Trees are fitted on the driver to ``labels.quality``, over a hash sample of about ``training_rows``
    labelled documents that aren't held out. Only statistics of the whole text count. A null text is
    scored as an empty one; labels without a document, a quality or an id are ignored; without any
    label, or with one kind only, every score is the labels' mean (0.5 for none).
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    fields = T.StructType([T.StructField("statistics", T.ArrayType(T.FloatType()))])
    measured = stored(per_row(texts, "text", fields, lambda: lambda text: (statistics(text),)).drop("text"), "quality")
    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    share = min(1.0, training_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    learnt = measured.join(sample, "doc_id").select("doc_id", "statistics", "quality").toArrow().sort_by("doc_id")
    rows = learnt["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    model = docs.sparkSession.sparkContext.broadcast(fit_trees(rows, learnt["quality"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack(as_numbers(batch.column(1))) if len(batch) else np.zeros((0, len(STATISTICS)))
            scores = pa.array(model.value.scores(rows), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def without_bad_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that ``score_quality`` rejects. Rows with the same ``doc_id`` go if any of them does."""
    rejected = score_quality(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
