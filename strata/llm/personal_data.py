"""Finding and removing personal data, and the words that give it away.

Patterns find email addresses, network addresses, card and phone numbers.  What
stands near such an entity may reveal it just as well: a name, an employer, a
nickname.  The corpus tells which words do.  A word that occurs in n documents,
in m contexts of an entity, makes that entity log(m/n / p) likelier, p being the
entity's share of all documents.  Its disclosure is this information as a part
of all there is to know about the entity, -log p: 1 if the word occurs nowhere
else.  Words above the disclosure threshold are generalised to a placeholder;
those above the removal threshold are cut, in whatever document they stand.

A word needs several different contexts of one entity, so that copies of a
document prove nothing, and must make the entity much likelier, so that the
words around an address printed on every page stay.

Everything is DataFrame code and runs inside the JVM.  Null and empty texts have
no spans.  Repeated rows have equal spans, a row each.  Positions count code
points, ends are exclusive.  Time grows with the square of the number of spans
in one text, noticeably so from about 100,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import known_rows, materialize

#: Every pattern starts only where the leftmost match must start and never backtracks, so long texts take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    # 12 to 19 digits, and no more of them before or after.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    # 9 to 15 digits.
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){8,14}+(?![ ().-]*+[0-9])",
}
#: The kind of words that reveal an entity.
TERM = "term"
WORD_GAP = r"[^\p{L}\p{N}]+"
#: Words on each side of an entity that may reveal it, and how far away they are looked for.
NEAR_WORDS, NEAR_CHARACTERS = 5, 100
#: Different contexts of one entity that a word must stand in.
LEAST_CONTEXTS = 3
#: A word must make the entity at least 2 to this power times likelier.
LEAST_BITS = 5
DISCLOSURE, REMOVAL = 0.8, 0.95
BROADCAST_TERMS = 1_000_000

SPANS = "array<struct<start:int,stop:int,kind:string,value:string>>"


def pattern_spans(text: Column, pattern: Column, kind: str) -> Column:
    """All matches as (start, stop, kind, value), from what the pattern matches and what lies between."""
    none = F.array().cast(SPANS)
    between = F.transform(F.split(text, pattern), lambda part: F.length(part))
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        stop = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The last gap has no match behind it.
    matched = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    found = F.aggregate(matched, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def _passes_luhn(value: Column) -> Column:
    """Whether the digits pass the check-sum of card numbers, which doubles every second one from the end."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[ -]", "")), "")
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def _small_parts(value: Column) -> Column:
    """Whether all parts of a dotted number are at most 255, leading zeros aside."""
    small = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255)
    return F.forall(F.split(value, r"\."), small)


def base_spans(text: Column) -> Column:
    """Email addresses, network addresses, card and phone numbers of a text, by start and then in this order."""
    each = {kind: pattern_spans(text, F.lit(pattern), kind) for kind, pattern in PATTERNS.items()}
    each["ip"] = F.filter(each["ip"], lambda s: _small_parts(s["value"]))
    each["card"] = F.filter(each["card"], lambda s: _passes_luhn(s["value"]))
    return in_order(F.concat(*each.values()))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind in the order of PATTERNS, terms last."""
    order = lambda s: F.array_position(F.array(*map(F.lit, [*PATTERNS, TERM])), s["kind"])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order(s).alias("order"), s.alias("span"))))
    return F.transform(ranked, lambda s: s["span"])


def _contexts(found: DataFrame) -> DataFrame:
    """One row per entity and different context: the entity and the words near it."""
    each = found.select("text", F.explode("spans").alias("s"))
    begin = F.greatest(F.col("s.start") - NEAR_CHARACTERS, F.lit(0))
    words = lambda part: F.array_remove(F.split(F.lower(part), WORD_GAP), "")
    left = words(F.substr("text", begin + 1, F.col("s.start") - begin))
    right = words(F.substr("text", F.col("s.stop") + 1, F.lit(NEAR_CHARACTERS)))
    near = F.concat(F.slice(F.reverse(left), 1, NEAR_WORDS), F.slice(right, 1, NEAR_WORDS))
    plain = F.regexp_replace(F.lower("s.value"), "[ ()-]", "")
    return each.select(F.struct("s.kind", plain.alias("value")).alias("entity"), near.alias("near")).distinct()


def _words_of(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), WORD_GAP))


def revealing_terms(
    docs: DataFrame,
    found: DataFrame,
    text: str = "text",
    least_contexts: int = LEAST_CONTEXTS,
    least_bits: float = LEAST_BITS,
    disclosure: float = DISCLOSURE,
) -> DataFrame:
    """Terms whose disclosure of some entity reaches the threshold: term and its highest disclosure.

    ``found`` has the text and spans of the documents with entities.
    """
    contexts = materialize(_contexts(found), "contexts")
    entities = contexts.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_contexts"))
    near = contexts.select("entity", F.explode(F.array_distinct("near")).alias("term")).groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
    near = materialize(near.where(F.col("together") >= least_contexts).join(entities, "entity"), "near-terms")
    # Counted before the join: common words near an entity occur in most documents.
    counts = docs.select(F.explode(_words_of(F.col(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    total = F.lit(float(max(docs.count(), 1)))
    told = F.log2(F.least(F.col("together") / F.col("documents"), F.lit(1.0)) * total / F.col("entity_contexts"))
    whole = F.log2(total / F.col("entity_contexts"))
    scored = near.join(counts, "term").where((told >= least_bits) & (told >= disclosure * whole))
    return scored.groupBy("term").agg(F.max(told / whole).alias("disclosure"))


def _term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """For documents (doc_id, text_hash, text) with revealing terms, the spans of these."""
    terms = broadcast_if_small(terms, BROADCAST_TERMS)
    held = docs.select("doc_id", "text_hash", "text", F.explode(_words_of(F.col("text"))).alias("term")).join(terms, "term")
    # Longer terms first, as the first alternative that fits is taken; they consist of letters and digits only.
    held = held.groupBy("doc_id", "text_hash").agg(F.first("text").alias("text"), F.array_sort(F.collect_set(F.struct((-F.length("term")).alias("n"), "term", "disclosure"))).alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms.term", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    known = F.map_from_entries(F.transform("terms", lambda t: F.struct(t["term"], t["disclosure"])))
    spans = held.select("doc_id", "text_hash", known.alias("known"), pattern_spans(F.col("text"), pattern, TERM).alias("found"))
    return spans.select(
        F.struct("doc_id", "text_hash").alias("same"), F.transform("found", lambda s: F.struct(*[s[n].alias(n) for n in ("start", "stop", "kind", "value")], F.element_at("known", F.lower(s["value"])).alias("disclosure"))).alias("term_spans")
    )


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **thresholds) -> DataFrame:
    """One row per document: doc_id, text_hash and all spans (start, stop, kind, value, disclosure).

    disclosure is 1 for the entities themselves.  Terms inside an entity are not listed again.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.coalesce(text, F.lit("")).alias("text"))
    spans = named.withColumn("spans", base_spans(F.col("text")))
    found = materialize(spans.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "entities")
    terms = materialize(revealing_terms(named, found.where(F.size("spans") > 0), **thresholds), "revealing-terms")
    base = F.transform("spans", lambda s: F.struct(*[s[n].alias(n) for n in ("start", "stop", "kind", "value")], F.lit(1.0).alias("disclosure")))
    if known_rows(terms) == 0:
        return found.select("doc_id", "text_hash", base.alias("spans"))
    more = materialize(_term_spans(named, terms), "term-spans")
    joined = found.join(more, F.struct(found["doc_id"], found["text_hash"]).eqNullSafe(more["same"]), "left")
    apart = lambda t: ~F.exists("spans", lambda s: (s["start"] < t["stop"]) & (t["start"] < s["stop"]))
    own = F.coalesce(F.filter("term_spans", apart), F.array().cast(more.schema["term_spans"].dataType))
    return joined.select("doc_id", "text_hash", in_order(F.concat(base, own)).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removal: float = REMOVAL, **thresholds) -> DataFrame:
    """The documents with entities and revealing terms replaced by their kind in brackets, and the most telling terms cut.

    Of spans that overlap, the one that starts first is taken, and of those with
    one start the first kind.
    """
    found = personal_spans(docs, doc_id, text, **thresholds).where(F.size("spans") > 0)
    found = found.select(F.struct("doc_id", "text_hash").alias("same_row"), F.col("spans").alias("row_spans")).dropDuplicates(["same_row"])
    row = docs.select(F.struct(*docs.columns).alias("row"))
    joined = row.join(found, F.struct(F.col(f"row.{doc_id}").alias("doc_id"), F.xxhash64(f"row.{text}").alias("text_hash")).eqNullSafe(F.col("same_row")), "left")
    whole = F.col(f"row.{text}")

    def write(state: Column, s: Column) -> Column:
        between = F.substr(whole, state["at"] + 1, s["start"] - state["at"])
        shown = F.when((s["kind"] == TERM) & (s["disclosure"] >= removal), "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        after = F.struct(s["stop"].alias("at"), F.concat(state["text"], between, shown).alias("text"))
        return F.when(s["start"] >= state["at"], after).otherwise(state)

    begun = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("row_spans", begun, write, lambda state: F.concat(state["text"], F.substr(whole, state["at"] + 1, F.length(whole))))
    return joined.select(*[F.when(F.col("row_spans").isNull(), whole).otherwise(clean).alias(c) if c == text else F.col(f"row.{c}").alias(c) for c in docs.columns])
