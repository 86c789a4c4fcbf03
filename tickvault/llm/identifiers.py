"""Personal identifiers in text, found by fixed rules and by learned contexts.

Fixed rules find e-mail addresses, IP addresses, card numbers and phone numbers. These are
the seeds of a search for identifiers in other forms. The words in front of a value, such as
``phone:`` or ``call me on``, are patterns, and the values they introduce are their instances. A pattern is
trusted as far as its instances are known, an instance as far as the best of its patterns is trusted, and the
two are worked out in turns over the whole corpus. Values that trusted patterns introduce are then added.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import keep, with_columns_aside
from tickvault.session import read_table

#: A run that can't succeed from its start can't from any later place either, so each pattern
#: tries a run once: long runs cost time in proportion to their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS]
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"

#: What may be an identifier: letters, digits and the signs of addresses and numbers, with six digits or an ``@``.
#: Ordinary words never are. Single spaces may part groups of digits.
VALUE = (
    r"(?<![\p{L}\p{N}@._%+()-])"
    r"(?=(?:[A-Za-z@._%+()-]*+[0-9]){6}|[+(]{0,2}[0-9](?:[ ().-]{0,3}[0-9]){5}|[A-Za-z0-9._%+-]++@[A-Za-z0-9])"
    r"[+(]*+[A-Za-z0-9]++(?:(?:[@._%+()-]++|(?<=[0-9])\)?[ ]\(?(?=[0-9]))[A-Za-z0-9]++)*+"
)
#: Words in front of a value that make its longest pattern, and the characters they are looked for in.
PATTERN_WORDS = 3
PATTERN_CHARS = 60
#: Turns of scoring, known instances that a pattern needs, and the trust that adds a value.
ROUNDS = 3
LEAST_KNOWN = 5
LEAST_TRUST = 0.8
#: Learned spans, some 50 bytes each, up to which they are sent to all tasks and the texts stay where they are.
SPANS_SENT = 500_000

#: Names that columns have on the way to the result.
INNER_COLUMNS = ("added", "owner", "owner_text")

#: Matches that are placed together.
RUN = 64
MATCH = "struct<before: string, value: string, start: int, end: int>"
SPAN = "struct<start: int, kind_order: int, end: int, kind: string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (before, value, start, end), in code points.

    ``before`` is the end of the text between the match and the one before it. Matches are placed in runs of
    ``RUN``, each from where the runs before it end, since adding to a long array copies it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pair = lambda gap, value: F.struct(gap, value).cast("struct<gap: string, value: string>")
    pairs = bound(found, lambda values: F.zip_with(F.slice(gaps, 1, F.size(values)), values, pair))
    none = F.array().cast(f"array<{MATCH}>")
    state = f"struct<at: int, spans: array<{MATCH}>>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        match = F.struct(F.right(pair["gap"], F.lit(PATTERN_CHARS)), pair["value"], start, end).cast(MATCH)
        return F.struct(end, F.concat(done["spans"], F.array(match))).cast(state)

    def place(runs: Column) -> Column:
        total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda n, more: n + more)
        lengths = F.transform(runs, lambda run: total(F.transform(run, lambda p: F.length(p["gap"]) + F.length(p["value"]))))
        begin = lambda sizes, number: F.struct(total(F.slice(sizes, 1, number)), none).cast(state)
        spans = lambda sizes: F.transform(runs, lambda run, number: F.aggregate(run, begin(sizes, number), step)["spans"])
        return F.flatten(bound(lengths, spans))

    split = lambda pairs: F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(RUN)), lambda at: F.slice(pairs, at, RUN))
    # Most texts have no match, and then the rest isn't worked out.
    return F.when(text.rlike(pattern), bound(bound(pairs, split), place)).otherwise(none)


def is_valid(kind: str, value: Column) -> Column:
    """The check that a match of a kind has to pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(IP_PARTS),
        "card": (F.length(digits) <= 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def spans_of_kind(text: Column, kind: str) -> Column:
    """Valid matches of one kind's fixed rule."""
    valid = F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
    parts = lambda m: (m["start"], F.lit(KINDS.index(kind)), m["end"], F.lit(kind))
    return F.transform(valid, lambda m: F.struct(*parts(m)).cast(SPAN))


def base_spans(text: Column) -> Column:
    """Spans that the fixed rules find, by start and then kind."""
    return F.array_sort(F.concat(*(spans_of_kind(text, kind) for kind in KINDS)))


def patterns_before(before: Column) -> Column:
    """The last two and three words of a text, in lower case, and the last one if it is a label such as ``phone:``.

    Any other single word stands before too many things to tell what they are.
    """
    words = F.filter(F.split(F.lower(before), r"[\s\"'(]+"), lambda word: word != "")
    last = lambda n: F.when(F.size(words) >= n, F.array_join(F.slice(words, -n, n), " "))
    label = F.when(last(1).rlike(r"\p{L}.*[:=#]$"), last(1))
    return F.array_compact(F.array(label, *map(last, range(2, PATTERN_WORDS + 1))))


def possible_values(docs: DataFrame) -> DataFrame:
    """Every value that may be an identifier: its document, patterns, place, and kind if a fixed rule knows it."""
    found = docs.where(F.col("text").rlike(VALUE)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.explode_outer(matches(F.col("text"), VALUE)).alias("v")
    )
    return found.select(
        "doc_id",
        "text_hash",
        patterns_before(F.col("v.before")).alias("patterns"),
        "v.value",
        "v.start",
        "v.end",
        F.get(base_spans(F.col("v.value")), F.lit(0))["kind"].alias("kind"),
    )


def trusted_values(values: DataFrame) -> DataFrame:
    """Values without a known kind that trusted patterns introduce, with the kind they are taken for."""
    edges = values.select(F.explode("patterns").alias("pattern"), "value", "kind")
    edges = keep(edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    scores = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    unknown = edges.where("kind is null").select("pattern", "value")
    known = scores
    for _ in range(ROUNDS):
        patterns = (
            edges.select("pattern", "value")
            .join(scores, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("found"))
            .where(F.col("found") >= LEAST_KNOWN)
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("found") / F.col("size")).alias("trust"))
        )
        learned = keep(unknown.join(patterns, "pattern").groupBy("value", "kind").agg(F.max("trust").alias("score")))
        scores = known.union(learned)
    best = learned.groupBy("value").agg(F.max_by("kind", "score").alias("kind"), F.max("score").alias("score"))
    return best.where(F.col("score") >= LEAST_TRUST).select("value", "kind")


def find_identifiers(docs: DataFrame, carry: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of each document with ``base`` and ``spans``.

    Both are arrays of (start, kind_order, end, kind) in code points, end exclusive, by start and then
    kind: what the fixed rules find in the whole text, and the same with what trusted patterns
    add. A null or empty text has neither. Repeated rows stay and have equal spans.
    """
    carry = [*carry]
    if any(c.lower() in INNER_COLUMNS for c in carry):
        return with_columns_aside(find_identifiers, docs, carry, INNER_COLUMNS)
    text = F.coalesce("text", F.lit(""))
    values = keep(possible_values(docs.select("doc_id", text.alias("text"))))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    learned = keep(
        values.where("kind is null")
        .drop("kind")
        .join(trusted_values(values), "value")
        .select(
            F.col("doc_id").alias("owner"),
            F.col("text_hash").alias("owner_text"),
            F.struct("start", order.alias("kind_order"), "end", "kind").cast(SPAN).alias("span"),
        )
    )
    added = learned.groupBy("owner", "owner_text").agg(F.collect_set("span").alias("added"))
    if learned.count() <= SPANS_SENT:
        added = F.broadcast(added)
    carried = [c for c in carry if c.lower() not in ("base", "spans")]
    same_text = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.xxhash64(text) == F.col("owner_text"))
    marked = docs.select(*dict.fromkeys([*carried, "doc_id", "text"])).join(added, same_text, "left")
    return marked.select(*carried, base_spans(text).alias("base"), "added").select(
        *carried, "base", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))).alias("spans")
    )


def mask(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    state = "struct<at: int, parts: array<string>>"
    start = F.struct(F.lit(0), F.array().cast("array<string>")).cast(state)

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        more = F.concat(done["parts"], F.array(before, label))
        parts = F.when(span["start"] >= done["at"], more).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]), parts).cast(state)

    masked = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, masked)).otherwise(text)


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of identifiers by kind in every document, and where they are."""
    found = find_identifiers(read_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
