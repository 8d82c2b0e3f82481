"""Secrets in documents: candidates by their form, false positives removed by a random forest.

A candidate is a long run of letters and digits, or any value assigned to a word that announces a secret. What it looks like (length, changes between kinds of
characters, how much of it common words cover) and where it stands (in a path, after which words) goes
into a random forest that has learnt from labelled findings. SQL functions and MLlib only.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from reelstats.llm.matches import with_matches
from reelstats.session import stored

#: At least 16 characters, a digit among them. Possessive repeats keep the search linear.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
#: Words that announce a secret.
ANNOUNCED = r"(?i)(?:password|passwd|pwd|token|secret|credential|api[_-]?key|access[_-]?key|private[_-]?key)"
#: A value of six characters or more assigned to such a word: all that is in quotes, else up to a blank or separator.
ASSIGNMENT = ANNOUNCED + r"""\w*+["']?\s*+[=:]\s*+"""
ASSIGNED = ASSIGNMENT + r"""(?:"[^"\r\n]{6,}+(?=")|'[^'\r\n]{6,}+(?=')|[^\s"'&,;<>]{5,}[^\s"'&,;<>.)\]}])"""
#: Access keys whose form alone settles what they are: four letters for the kind, then 16 capitals or digits.
KNOWN_FORM = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$"
#: Common words of the corpus that count as a dictionary.
DICTIONARY_WORDS = 500
#: Labelled findings to learn from: a hash sample of about this many if there are more.
TRAINING_ROWS = 50_000
TREES, DEPTH, SEED = 40, 8, 7
NEAR = 40


def _share(value: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{characters}]", "")) / F.length(value)


def _changes(value: Column, before: str, after: str) -> Column:
    return F.regexp_count(value, F.lit(f"(?<=[{before}])[{after}]")) / F.length(value)


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's most frequent words of four letters or more."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{4,}+"), F.lit(0))).alias("word"))
    return [row["word"] for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def find_candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """``doc_id``, ``start``, ``end``, the features and ``label`` of each candidate; never the candidate itself.

    ``label`` is 1 for an access key of known form, a password in an address and a value with a digit, no address, that is
    assigned to a word that announces a secret, 0 for a number and for a part of a path or address without such
    a word, else null.
    """
    found = with_matches(docs.select("doc_id", "text"), {"_runs": CANDIDATE, "_assigned": ASSIGNED})

    def assigned_value(span: Column) -> Column:
        value = F.regexp_replace(span["value"], "^" + ASSIGNMENT + "[\"']?", "")
        return F.struct(value.alias("value"), (span["end"] - F.length(value)).alias("start"), span["end"].alias("end"))

    found = found.withColumn("_assigned", F.transform("_assigned", assigned_value))
    apart = F.filter("_runs", lambda run: ~F.exists("_assigned", lambda x: (x["start"] < run["end"]) & (run["start"] < x["end"])))
    found = found.select("doc_id", "text", F.inline(F.concat("_assigned", apart)))
    value = F.col("value")
    before = F.substring("text", F.greatest(F.lit(1), F.col("start") + 1 - NEAR), F.least(F.lit(NEAR), "start"))
    found = found.withColumns({"before": before, "after": F.substring("text", F.col("end") + 1, F.lit(NEAR))}).drop("text")
    covered = F.lit(0.0)
    if dictionary:
        longest_first = "|".join(sorted(dictionary, key=lambda word: (-len(word), word)))
        covered = 1 - F.length(F.regexp_replace(F.lower(value), longest_first, "")) / F.length(value)
    in_address = F.regexp("before", F.lit("[:/]$")) & F.regexp("after", F.lit(r"^@\w"))
    password = in_address & F.regexp("before", F.lit(r"//[^\s/@]*:$"))
    in_path = F.regexp("before", F.lit(r"(?:[./\\:@]|%2F)$")) | F.regexp("after", F.lit(r"^[./\\@]\w"))
    in_path = in_path & ~in_address
    features = {
        "length": F.length(value),
        "digits": _share(value, "0-9"),
        "capitals": _share(value, "A-Z"),
        "hexadecimal": _share(value, "0-9a-f"),
        "letter_to_digit": _changes(value, "A-Za-z", "0-9"),
        "digit_to_letter": _changes(value, "0-9", "A-Za-z"),
        "small_to_capital": _changes(value, "a-z", "A-Z"),
        "dictionary": covered,
        "slashes": _share(value, "/"),
        "path": in_path,
        "announced": F.regexp("before", F.lit(ANNOUNCED)),
        "assigned": F.regexp("before", F.lit(r"[=:]\s*[\"']?$")),
        "quoted": F.regexp("after", F.lit("^[\"']")),
        "word_before": F.length(F.regexp_extract("before", r"(\p{L}*)\P{L}*$", 1)),
        "word_after": F.length(F.regexp_extract("after", r"^\P{L}*(\p{L}*)", 1)),
    }
    assigned = F.regexp("before", F.lit(ASSIGNMENT + "[\"']?$")) & F.regexp(value, F.lit(r"^(?!\w+://).*[0-9]"))
    label = F.when(F.regexp(value, F.lit(KNOWN_FORM)) | assigned | password, 1).when(F.regexp(value, F.lit("^[0-9-]+$")) | in_path, 0)
    numbers = [F.coalesce(feature.cast("double"), F.lit(0.0)).alias(name) for name, feature in features.items()]
    return found.select("doc_id", "start", "end", *numbers, label.alias("label"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``start``, ``end`` (exclusive, in characters) and ``score`` of each secret in whole texts.

    ``labelled`` are reviewed findings: ``doc_id``, ``start``, ``end`` and ``is_secret`` (0 or 1). Without
    them the forest learns from candidates whose form or place settles what they are. A candidate counts as
    a secret from score 0.5 on. If all labels agree, they hold for every candidate; without labels, every
    candidate is reported. Null and empty texts have no secrets, and repeated rows have theirs repeated.
    """
    candidates = find_candidates(docs, common_words(docs))
    if labelled is not None:
        reviewed = labelled.select("doc_id", "start", "end", F.col("is_secret").cast("int").alias("label"))
        candidates = candidates.drop("label").join(reviewed.dropDuplicates(["doc_id", "start", "end"]), ["doc_id", "start", "end"], "left")
    candidates = stored(candidates, "secret-candidates")
    counts = {row["label"]: row["count"] for row in candidates.where("label is not null").groupBy("label").count().collect()}
    if len(counts) < 2:
        return candidates.select("doc_id", "start", "end", F.lit(float(next(iter(counts), 1))).alias("score")).where("score >= 0.5")
    features = [name for name in candidates.columns if name not in ("doc_id", "start", "end", "label")]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(candidates)
    share = round(1_000_000 * min(1.0, TRAINING_ROWS / sum(counts.values())))
    known = vectors.where("label is not null").where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1_000_000)) < share)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(known)
    scored = forest.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "start", "end", "score")
