"""Personal data in texts: fixed patterns, and identifiers that appear in the same contexts.

Everything is a column expression, an aggregation or a join; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.common import id_and_text
from churnlab.session import materialize

# The possessive repetitions and the starts after \G (the end of the match before) find what
# plain ones would, in time linear in the text:
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([ -]?[0-9])+
#   phone \+[0-9][ ().0-9-]+[0-9]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without a match of this holds none of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
#: Words with a digit or an at sign, and phone and card numbers with blanks inside.
MENTION = (r"\+[0-9][ ().0-9-]+[0-9]|(?<![0-9])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
           r"|(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_SPANS = "array<struct<start:int,stop:int,match:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether every second digit from the right, doubled and its digits added, and the rest sum to tens."""
    digit = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digit, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


#: What a match must be besides.
VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: ~m.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"),
    "card": lambda m: F.length(_digits(m)).between(16, 19) & _luhn(m),
    "phone": lambda m: F.length(_digits(m)).between(8, 15),
}


def matches(text: Column, pattern: str, hint: str, context: bool = False) -> Column:
    """Leftmost non-overlapping matches with their positions in code points; with ``context``,
    also the end and the start of the text between each match and the one before, and a last
    entry without a match for the text behind them all.

    Splitting at a pattern leaves what lies between its matches, so positions are sums of
    the lengths so far.
    """
    kind = _SPANS if not context else _SPANS.replace("match:string", "match:string,before:string,ahead:string")
    both = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda p, m: F.struct(p.alias("p"), m.alias("m")))

    def add(state: Column, x: Column) -> Column:
        start = state.at + F.length(x.p)
        stop = start + F.coalesce(F.length(x.m), F.lit(0))
        found = [start.alias("start"), stop.alias("stop"), x.m.alias("match"), *([F.right(x.p, F.lit(60)).alias("before"), F.left(x.p, F.lit(60)).alias("ahead")] if context else [])]
        more = F.concat(state.found, F.array(F.struct(*found)))
        return F.struct(stop.alias("at"), (more if context else F.when(x.m.isNull(), state.found).otherwise(more)).alias("found"))

    none = F.array().cast(kind)
    return F.when(text.rlike(hint), F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s.found)).otherwise(none)


def fixed_spans(text: Column, kind: str) -> Column:
    return F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda s: VALID[kind](s.match))


def _contexts(before: Column, after: Column) -> Column:
    """(form, context) of a mention: one and two words before it and behind it, in lower case,
    as far as there are any up to the next mention."""
    words = lambda c: F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    left, right = words(before), words(after)
    forms = [F.when(F.size(left) >= n, F.concat(F.array_join(F.slice(left, -n, n), " "), F.lit(" _"))) for n in (1, 2)]
    forms += [F.when(F.size(right) >= n, F.concat(F.lit("_ "), F.array_join(F.slice(right, 1, n), " "))) for n in (1, 2)]
    return F.filter(F.array(*[F.struct(F.lit(i).alias("form"), c.alias("context")) for i, c in enumerate(forms)]), lambda x: x.context.isNotNull())


def _kind(mention: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind in reversed(PATTERNS):
        match = F.regexp_extract(mention, PATTERNS[kind], 0)
        found = F.when((match != "") & VALID[kind](match), kind).otherwise(found)
    return found


def confident_patterns(mentions: DataFrame, rounds: int, least_seeds: int, confidence: float) -> DataFrame:
    """(context, kind) of the contexts that introduce identifiers of a kind.

    ``mentions`` has form, context, item and kind, null where no fixed pattern knows the item.
    Contexts and items form a graph. A context scores the mean of its items' scores, with one more
    item of score zero; an unknown item scores by its contexts of one form, as the chance that one
    of them is right, and the best form counts. Known items keep score one, and each turn carries
    scores one step further. What stands in a confident context is known from the next turn on,
    so it can speak for contexts that few fixed patterns know.
    """
    edges = materialize(mentions.groupBy("form", "context", "item").agg(F.max("kind").alias("known")), "mention-graph")
    size = materialize(edges.groupBy("context").agg(F.count("*").alias("size")).where(F.col("size") >= least_seeds), "mention-contexts")
    known = edges.where("known is not null").groupBy("item").agg(F.max("known").alias("kind"))
    edges, scores = edges.drop("known"), None
    for turn in range(rounds + 1):
        # Only contexts with enough known items can score, so the others never meet the graph again.
        seeds = (edges.join(known, "item").groupBy("context", "kind").agg(F.count("*").alias("seeds"))
                 .where(F.col("seeds") >= least_seeds).join(size, "context"))
        base = F.col("seeds") / (F.col("size") + 1)
        if scores is None:
            scores = materialize(seeds.withColumn("score", base), "mention-scores")
        else:
            scores = seeds.join(scores.select("context", "kind", F.col("score").alias("old")), ["context", "kind"], "left")
            scores = materialize(scores.withColumn("score", F.greatest(base, F.coalesce("old", F.lit(0.0)))).drop("old"), "mention-scores")
        if turn == rounds:
            break
        unknown = edges.join(known, "item", "left_anti")
        items = (unknown.join(scores, "context").groupBy("item", "kind", "form")
                 .agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("belief"))
                 .groupBy("item", "kind").agg(F.max("belief").alias("belief")))
        gained = unknown.join(items, "item").groupBy("context", "kind").agg(F.sum("belief").alias("gained"))
        scores = materialize(scores.join(gained, ["context", "kind"], "left").withColumn(
            "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("size") + 1)).drop("gained"), "mention-scores")
        found = (unknown.join(_confident(scores, confidence), "context").groupBy("item")
                 .agg(F.max_by("kind", F.struct("score", "kind")).alias("kind")))
        known = materialize(known.union(found), "mention-items")
    return _confident(scores, confidence).select("context", "kind")


def _confident(scores: DataFrame, confidence: float) -> DataFrame:
    # Belief passed back and forth lifts only contexts whose items are mostly known already.
    return scores.where((F.col("score") >= confidence) & (2 * F.col("seeds") > F.col("size")))


def personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 5, confidence: float = 0.7) -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Returns doc_id, an array column for each kind of PATTERNS with the spans (start, stop,
    match) that its fixed pattern finds, and ``added``: spans (kind, start, stop) that no
    fixed pattern knows but that stand next to one or two words, before or behind, which mostly
    go with one kind. At least ``least_seeds`` different known items must stand there, those
    found in earlier turns included, and the words' score must reach ``confidence`` within
    ``rounds`` turns. Positions are code points. A null text
    is empty and has no spans. Repeated rows and ids stay; other columns are ignored.
    """
    text = F.col("text")
    rows = id_and_text(docs).select("doc_id", F.xxhash64("text").alias("h"), *[fixed_spans(text, k).alias(k) for k in PATTERNS],
                                    matches(text, MENTION, "[0-9@]", context=True).alias("mentions"))
    rows = materialize(rows, "personal-data")
    # The text behind a mention is the one ahead of the next.
    pairs = F.zip_with("mentions", F.slice("mentions", 2, F.greatest(F.size("mentions"), F.lit(1))),
                       lambda m, n: F.struct(m.alias("m"), n.ahead.alias("after")))
    mentions = rows.select("doc_id", "h", F.explode(F.filter(pairs, lambda x: x.m.match.isNotNull())).alias("x")).select(
        "doc_id", "h", "x.m.start", "x.m.stop", F.lower("x.m.match").alias("item"), _kind(F.col("x.m.match")).alias("kind"),
        F.explode(_contexts(F.col("x.m.before"), F.col("x.after"))).alias("c")).select("*", "c.*").drop("c")
    patterns = confident_patterns(mentions, rounds, least_seeds, confidence)
    new = (mentions.where("kind is null").drop("kind").join(patterns, "context")
           .groupBy("doc_id", "h").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "stop"))).alias("new")))
    out = rows.alias("r").join(new.alias("n"), F.col("r.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("r.h") == F.col("n.h")), "left")
    every = F.concat(*PATTERNS)
    free = F.filter("new", lambda s: ~F.exists(every, lambda b: (b.start < s.stop) & (s.start < b.stop)))
    return out.select("r.doc_id", *PATTERNS, F.coalesce(free, F.array().cast("array<struct<kind:string,start:int,stop:int>>")).alias("added"))


def span_list(spans: Column, kind: str | None = None) -> Column:
    """kind:start:end of each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind) if kind else s.kind, s.start, s.stop))


def all_spans(kind: str) -> Column:
    """kind:start:end of the fixed and the added spans of one kind in a row of ``personal_data``, by start."""
    place = lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop"))
    added = F.filter("added", lambda s: s.kind == kind)
    return span_list(F.array_sort(F.concat(F.transform(F.col(kind), place), F.transform(added, place))), kind)
