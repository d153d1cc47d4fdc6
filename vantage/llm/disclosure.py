"""Find personal data in texts, and the words that would give it away if it alone were removed.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.  A
word may still reveal such an entity: a nickname that hardly ever appears but beside one
phone number tells whose text it is.  How much a word says about an entity is their
pointwise mutual information, estimated from the words around each entity and from the
counts of those words in the whole corpus.  It is measured against the entity's own
information: at 1, the word is never seen without the entity.

Everything is an expression or a join of Spark SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.staging import staged

# Forms of personal data.  Repetitions never give characters back, and a form starts only where
# the characters before it could not belong to it, so a long run of characters is read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that every match of the form holds: texts without it are not searched.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = r"[\p{L}\p{N}]"
KINDS = (*PATTERNS, "term")
CONTEXT_CHARS = 80  # how far from an entity a word still counts as beside it
CLOSE_CHARS = 15  # cases that agree in this many characters on both sides have the same surroundings
SPAN = "array<struct<start:int,end:int,found:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_valid(kind: str, found: Column) -> Column:
    """Whether a match of a kind's form is an entity of that kind."""
    digits = _digits(found)
    if kind == "ip":
        part = lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(found, r"\."), part)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def spans(text: str, pattern: str | Column, valid=lambda found: F.lit(True)) -> Column:
    """The valid matches of a pattern in a text column: start and end (exclusive) in characters, and the match."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    # Between the pieces of a split text lie the matches, so lengths give their places.
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    matches = F.filter(parts, lambda p: p["found"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("kept"))

    def add(state: Column, p: Column) -> Column:
        begin = state["at"] + F.char_length(p["gap"])
        end = begin + F.char_length(p["found"])
        one = F.struct(begin.alias("start"), end.alias("end"), p["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(valid(p["found"]), F.concat(state["kept"], F.array(one))).otherwise(state["kept"]).alias("kept"))

    return F.when(F.size(matches) > 0, F.aggregate(matches, start, add, lambda s: s["kept"])).otherwise(F.array().cast(SPAN))


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with one array of spans per kind of ``PATTERNS``."""
    for kind, pattern in PATTERNS.items():
        found = spans("text", pattern, lambda m, kind=kind: _is_valid(kind, m))
        docs = docs.withColumn(kind, F.when(F.contains("text", F.lit(NEEDED[kind])), found).otherwise(F.array().cast(SPAN)))
    return docs


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{TERM}++"), F.lit(0))


def disclosing_terms(found: DataFrame, threshold: float = 0.95, min_contexts: int = 3) -> DataFrame:
    """Words that reveal a protected entity: ``term, kind, disclosure``, from rows of :func:`with_entities`.

    A word counts beside an entity if it stands within ``CONTEXT_CHARS`` characters of it.
    The two must meet in ``min_contexts`` different surroundings, none of which makes up
    more than half of the cases: many copies of one text prove nothing.  ``disclosure`` is
    the word's mutual information with the entity over the entity's own information, for
    the entity that it reveals most.
    """
    of_kind = lambda kind: F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found")))
    near = found.select("text", F.explode(F.concat(*map(of_kind, PATTERNS))).alias("e")).select(
        "e.kind", F.col("e.found").alias("entity"),
        F.substring("text", F.greatest(F.col("e.start") - CONTEXT_CHARS, F.lit(0)) + 1, F.least(F.col("e.start"), F.lit(CONTEXT_CHARS))).alias("before"),
        F.substring("text", F.col("e.end") + 1, F.lit(CONTEXT_CHARS)).alias("after"))
    # Other entities nearby are no words, and a word cut off at the edge of the context is none either.
    clean = lambda c: reduce(lambda text, pattern: F.regexp_replace(text, pattern, " "), PATTERNS.values(), c)
    inner = F.concat_ws(" ", clean(F.regexp_replace("before", f"^{TERM}+", "")), clean(F.regexp_replace("after", f"{TERM}++$", "")))
    context = F.xxhash64(F.right("before", F.lit(CLOSE_CHARS)), F.left("after", F.lit(CLOSE_CHARS)))
    pairs = near.select("kind", "entity", context.alias("context"), F.explode(F.array_distinct(_terms(inner))).alias("term"))
    per_context = pairs.groupBy("kind", "entity", "term", "context").agg(F.count(F.lit(1)).alias("n"))
    together = per_context.groupBy("kind", "entity", "term").agg(F.count(F.lit(1)).alias("contexts"), F.max("n").alias("most"), F.sum("n").alias("together"))
    together = together.where((F.col("contexts") >= min_contexts) & (2 * F.col("most") <= F.col("together")))
    entities = near.groupBy("kind", "entity").agg(F.count(F.lit(1)).alias("entity_times"))
    words = staged(found.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_times")), "term-counts")
    total = float(words.agg(F.sum("term_times")).first()[0] or 0)
    information = F.log(F.greatest(total / F.col("entity_times"), F.lit(2.0)))
    # The share of the word's occurrences that stand beside the entity, in bits lost against certainty.
    strength = 1 + F.log(F.least(F.col("together") / F.col("term_times"), F.lit(1.0))) / information
    scored = together.join(entities, ["kind", "entity"]).join(words, "term").withColumn("disclosure", strength).where(F.col("disclosure") >= threshold)
    return scored.groupBy("term").agg(F.max_by("kind", F.struct("disclosure", "kind")).alias("kind"), F.max("disclosure").alias("disclosure"))


def _replaced(text: str, every: str) -> Column:
    """The text with each span of ``every`` (start, end, put; ascending) replaced; overlapping ones become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] < state["at"], state["parts"]).otherwise(F.concat(state["parts"], F.array(gap, s["put"]))).alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
    return F.aggregate(every, start, add, rest)


def sanitise(docs: DataFrame, threshold: float = 0.95, remove_at: float = 0.99, min_contexts: int = 3) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text), and the text without it.

    Returns doc_id, text, an array of spans (start, end, found; in characters) for each of
    email, ip, card and phone, another, ``term``, of the words that reveal such an entity
    (see :func:`disclosing_terms`), and ``sanitised``.  There, entities are replaced by
    their kind, revealing words by the kind of what they reveal, and those with a disclosure
    of ``remove_at`` or more are removed.  Such words count wherever they stand, also in
    texts without the entity.  A null text counts as empty; further columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = staged(with_entities(texts), "entities")
    # Written first, so that their sizes are known: small tables are then broadcast, large ones shuffled.
    revealing = staged(disclosing_terms(found, threshold, min_contexts), "revealing-terms")
    terms = found.select("row", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).join(revealing, "term")
    held = staged(terms.groupBy("row").agg(F.collect_list(F.struct("term", "kind", "disclosure")).alias("held")), "terms-held")
    names = F.array_join(F.transform("held", lambda t: t["term"]), "|")
    pattern = F.concat(F.lit(f"(?<!{TERM})(?:"), names, F.lit(f")(?!{TERM})"))
    apart = lambda s: ~F.exists(F.concat(*PATTERNS), lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    marked = found.join(held, "row", "left").withColumn("term", F.when(F.col("held").isNull(), F.array().cast(SPAN)).otherwise(F.filter(spans("text", pattern), apart)))

    def put(term: Column) -> Column:
        known = F.filter("held", lambda t: t["term"] == term)[0]
        return F.when(known["disclosure"] >= remove_at, F.lit("")).otherwise(F.concat(F.lit("["), known["kind"], F.lit(" holder]")))

    replaced = lambda kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), (put(s["found"]) if kind == "term" else F.lit(f"[{kind}]")).alias("put")))
    marked = marked.withColumn("every", F.array_sort(F.concat(*map(replaced, KINDS))))
    return marked.select("doc_id", "text", *KINDS, _replaced("text", "every").alias("sanitised"))


def span_list(kinds: tuple[str, ...]) -> Column:
    """The spans of the given kinds as ``kind:start:end``, joined by commas."""
    of_kind = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    return F.array_join(F.concat(*map(of_kind, kinds)), ",")
