"""Personal data and the words that give it away, with SQL functions only.

Addresses and numbers are found by their form. Besides, corpus co-occurrence shows which words reveal
a protected value: if a word keeps turning up in texts with it and hardly anywhere else, a reader can infer the
value from the word. The share of the value's information that a word discloses is their pointwise mutual
information over the value's own information content. Words over one threshold are generalised, over a
higher one removed, in the documents that mention the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelstats.llm.frames import unused
from reelstats.llm.matches import running, with_matches, with_value
from reelstats.session import stored

#: Forms of personal data. A look-behind or the end of the last match (\G) starts each search at the start of a run,
#: and possessive repeats never go back, so that long runs take time in proportion to their length.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$"
#: Kinds of words that reveal a protected value, by what becomes of them.
ACTIONS = GENERALISED, REMOVED = "generalised", "removed"
#: Shares of a value's information from which a word that discloses them is generalised or removed.
GENERALISE_FROM, REMOVE_FROM = 0.75, 0.9
#: Different texts in which a word must stand with a value.
MIN_TEXTS = 3
WORD = r"\p{L}++"
#: Words of a text that are paired with its values at once, so that a long text is spread over tasks.
PART_WORDS = 1_000
#: Opens each piece of UTF-32, so that a byte-order mark in the text itself stays.
BYTE_ORDER = "0000FEFF"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.regexp(value, F.lit(IP_PARTS)),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_spans``: each address or number by its form, as ``kind``, ``value``, ``start`` and ``end``."""
    found = with_matches(docs, {f"_{kind}": form for kind, form in FORMS.items()})

    def spans(kind: str) -> Column:
        valid = F.filter(f"_{kind}", lambda span: _valid(kind, span["value"]))
        return F.transform(valid, lambda span: F.struct(F.lit(kind).alias("kind"), *[span[name].alias(name) for name in ("value", "start", "end")]))

    return found.withColumn("_spans", F.concat(*map(spans, FORMS))).drop(*[f"_{kind}" for kind in FORMS])


def _words(text: Column) -> Column:
    """The different words of a text, without those inside its addresses."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.regexp_replace(text, FORMS["email"], " ")), F.lit(WORD), F.lit(0)))


def disclosing_words(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """``value``, ``word`` and ``action`` for each word that discloses too much of a protected value.

    ``mentions`` has the different ``values`` and ``words`` of each text in ``docs`` that has values, and its hash
    ``same``. Values, words and pairs are all counted in different texts: copies say nothing new.
    """
    texts = mentions.dropDuplicates(["same"])
    parts = F.greatest(F.lit(1), F.ceil(F.size("words") / PART_WORDS)).cast("int")
    values = texts.select("same", parts.alias("parts"), F.explode("values").alias("value"))
    counts = values.groupBy("value").agg(F.count("*").alias("mentioned")).where(F.col("mentioned") >= MIN_TEXTS)
    counts = stored(counts, "repeated-values")
    values = values.join(counts, "value").select("same", "value", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    cut = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.slice("words", i * PART_WORDS + 1, F.lit(PART_WORDS)))
    words = texts.select("same", F.posexplode(cut).alias("part", "words"))
    together = values.join(words, ["same", "part"]).select("value", F.explode("words").alias("word"))
    together = together.groupBy("value", "word").agg(F.count("*").alias("both")).where(F.col("both") >= MIN_TEXTS)
    pairs = stored(together.join(counts, "value"), "values-with-words")

    same = F.xxhash64("text").alias("same")
    copied = stored(docs.groupBy(same).agg(F.count("*").alias("copies")).where("copies > 1"), "copied-texts")
    documents = F.lit(docs.count() - (copied.agg(F.sum(F.col("copies") - 1)).first()[0] or 0))
    # Each copy counts as its share of one text.
    share_of_text = (1 / F.coalesce("copies", F.lit(1))).alias("part")
    all_words = docs.select("text", same).join(copied, "same", "left").select(share_of_text, F.explode(_words(F.col("text"))).alias("word"))
    spread = all_words.groupBy("word").agg(F.round(F.sum("part")).alias("spread"))
    # log2 p(word | value) / p(word), over -log2 p(value)
    gain = F.log2(F.col("both") / F.col("mentioned") * documents / F.col("spread"))
    share = gain / F.log2(F.greatest(F.lit(2.0), documents / F.col("mentioned")))
    action = F.when(share >= REMOVE_FROM, REMOVED).when(share >= GENERALISE_FROM, GENERALISED)
    scored = pairs.join(spread, "word").select("value", "word", action.alias("action"))
    return scored.where("action is not null")


def _span(kind: Column, span: Column) -> Column:
    return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _with_spans(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the spans of ``find_personal_data`` in a column called ``name``, which it lacks."""
    # The steps below add columns of their own, so others get names that cannot clash with theirs.
    others = {column: f"_{i}" for i, column in enumerate(docs.columns) if column not in ("doc_id", "text")}
    values = F.array_distinct(F.transform("_spans", lambda span: F.lower(span["value"]))).alias("values")
    mentions = base_spans(docs.select("doc_id", "text")).where(F.size("_spans") > 0)
    mentions = stored(mentions.select("doc_id", F.xxhash64("text").alias("same"), values, _words(F.col("text")).alias("words")), "mentions")

    words = mentions.select("doc_id", F.explode("values").alias("value")).distinct().join(disclosing_words(docs, mentions), "value")
    listed = words.groupBy("doc_id").agg(
        *[F.array_join(F.collect_set(F.when(F.col("action") == kind, F.col("word"))), "|").alias(kind) for kind in ACTIONS]
    )
    patterns = [
        F.when(F.col(kind) != "", F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), kind, F.lit(r")(?!\p{L})"))).alias(f"_{kind}")
        for kind in ACTIONS
    ]
    listed = stored(listed.select(F.col("doc_id").alias("_doc"), *patterns), "disclosing-words")

    found = base_spans(docs.withColumnsRenamed(others).join(listed, F.col("doc_id") == F.col("_doc"), "left"))
    found = with_matches(found, {f"_{kind}_spans": F.col(f"_{kind}") for kind in ACTIONS})
    base = F.transform("_spans", lambda span: _span(span["kind"], span))

    def more(kind: str) -> Column:
        return F.transform(f"_{kind}_spans", lambda span: _span(F.lit(kind), span))

    own = [F.col(others.get(column, column)).alias(column) for column in docs.columns]
    return found.withColumn("_all", F.concat(base, *map(more, ACTIONS))).select(*own, F.col("_all").alias(name))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: all personal data and disclosing words of each whole text.

    A span has ``kind``, ``start`` and ``end`` (exclusive, in characters). Kinds come in the order of
    ``FORMS``, then generalised and removed words, each by ``start``. Spans of different kinds may
    overlap. A null or empty text has none. Words are looked up by ``doc_id``: rows that share one share
    their words, and rows without one have none. A column called ``spans`` is replaced.
    """
    return _with_spans(docs.drop("spans"), "spans")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of ``find_personal_data`` taken out of ``text``.

    Personal data and generalised words leave their kind in brackets, removed words nothing. Spans that
    overlap leave one mark, that of the first. A null text stays null; the columns stay as they are.
    """
    name = unused(docs, "_found")
    text = F.when(F.size(name) > 0, _without("text", name)).otherwise(F.col("text"))
    return _with_spans(docs, name).withColumn("text", text).select(*[f"`{column}`" for column in docs.columns])


def _without(text: str, spans: str) -> Column:
    """The text with marks in place of its spans, put together from what lies between them."""
    end_of_text = F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit(REMOVED).alias("kind"))
    places = F.concat(F.array_sort(F.transform(spans, _by_place)), F.array(end_of_text))

    def pieces(wide: Column, places: Column) -> Column:
        reached = running(F.transform(places, lambda span: span["end"]), F.greatest)
        before = F.slice(F.concat(F.array(F.lit(0)), reached), 1, F.size(places))

        def piece(span: Column, at: Column) -> Column:
            between = F.substring(wide, 4 * at + 1, 4 * (span["start"] - at))
            mark = F.when(span["kind"] == REMOVED, "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
            return F.when(span["start"] >= at, F.concat(F.decode(F.concat(F.unhex(F.lit(BYTE_ORDER)), between), "UTF-32"), mark)).otherwise("")

        return F.array_join(F.zip_with(places, before, piece), "")

    # With four bytes for each character, a piece is found without reading what comes before it.
    return with_value(F.encode(text, "UTF-32"), lambda wide: with_value(places, lambda places: pieces(wide, places)))


def _by_place(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))
