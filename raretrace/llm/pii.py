"""Personal data: fixed formats first, then identifiers found by the words before them.

E-mail addresses, IP addresses, card and phone numbers are found by their format.
They are the first seeds of a search for identifiers that no format describes.  The
two words before a seed are a pattern; the identifier-like tokens that follow the same
words elsewhere are its instances.  Patterns and instances form a graph that is worked
out in rounds.  A pattern is as good as the mean of its instances, and an instance is
as good as the patterns that vouch for it.  In each round the instances of good patterns
are seeds as well, so they bring up patterns that no fixed format ever followed.  What
stands behind a good pattern is reported.

The texts are scanned once.  The graph holds each pattern and value once, with the
counting done before the shuffle, so a very common pattern is no heavy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raretrace.llm.quality_rules import let
from raretrace.session import saved

KINDS = ["email", "ip", "card", "phone"]

#: The formats.  Possessive runs and the look-behinds only spare the regex engine useless attempts: a failure at the
#: start of a run of such characters means a failure anywhere in it, and \G resumes where the last match ended.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT = r"(?i:\(at\)|\[at\])"
_GROUP = r"\(?[0-9]{1,5}+\)?+(?:-[0-9]{1,5}+)*+(?![^\s.,;:!?]|[.,;:!?]\S)"
#: What could be an identifier: words around a written-out at sign, six or more digits in groups with blanks between
#: them, and single words that hold a digit or an at sign of either form.
TOKEN = (rf"(?<!\S)(?:[^\s()\[\]]++ ?{_AT} ?\S++|(?=(?:[ ()-]*+[0-9]){{6}}){_GROUP}(?: {_GROUP})++[.,;:!?]*+"
         rf"|(?=[^\s0-9@]*+[0-9@]|\S*?{_AT})\S++)")
#: What an unseen identifier must look like to be taken for one of a kind.
LIKE = {"email": r"@|\(at\)|\[at\]", "ip": r"[0-9a-f]+([.:][0-9a-f]+){3}", "card": r"[0-9].*([0-9].*){11}",
        "phone": r"[0-9].*([0-9].*){5}"}

ROUNDS, MIN_SEEDS, MIN_SCORE = 3, 3, 0.6

_SPAN = "array<struct<start:int,end:int,hit:string,context:string>>"


def _blocks(items: Column, size: int) -> Column:
    """``items`` cut into arrays of ``size``.  Work on short arrays keeps the cost of a very long text in proportion."""
    return F.when(F.size(items) > 0, F.transform(F.sequence(F.lit(1), F.size(items), F.lit(size)),
                                                 lambda i: F.slice(items, i, F.lit(size))))


def _running_sums(numbers: Column) -> Column:
    """Sum of each number and all before it."""
    def sums(part: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, first, lambda done, n: F.struct(
            (done["sum"] + n).alias("sum"), F.concat(done["all"], F.array(done["sum"] + n)).alias("all")), lambda done: done["all"])

    def add(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, n: total + n))
        return let(sums(totals, F.lit(0)), lambda ends: F.flatten(F.transform(
            parts, lambda part, i: sums(part, F.coalesce(F.get(ends, i - 1), F.lit(0))))))

    return let(_blocks(numbers, 64), add)


def _context(before: Column) -> Column:
    """The last two words of ``before`` in lower case; null if there are fewer or the text runs on."""
    last = F.regexp_extract(F.lower(before), r"^(?s:.*)(?<!\S)(\S++\s++\S++)\s++$", 1)
    return F.when(last != "", F.regexp_replace(last, r"\s+", " "))


def located(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: ``start``, ``end`` (code points), ``hit`` and the two words before, ``context``."""
    def rows(parts: Column, ends: Column) -> Column:
        hits, gaps = parts["hits"], parts["gaps"]

        def row(hit: Column, i: Column) -> Column:
            end = F.get(ends, i)
            # the words before a hit may be hits themselves
            before = [part for k in (2, 1) for part in (F.get(gaps, i - k), F.get(hits, i - k))] + [F.get(gaps, i)]
            return F.struct((end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit"),
                            _context(F.concat_ws("", *before)).alias("context"))

        return F.transform(hits, row)

    def found(parts: Column) -> Column:
        lengths = F.transform(parts["hits"], lambda hit, i: F.length(hit) + F.length(F.get(parts["gaps"], i)))
        return F.when(F.size(parts["hits"]) == 0, F.array().cast(_SPAN)).otherwise(
            let(_running_sums(lengths), lambda ends: rows(parts, ends)))

    return let(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                        F.split(text, pattern, -1).alias("gaps")), found)


def outside(tokens: Column, base: Column) -> Column:
    """The ``tokens`` that overlap none of ``base``."""
    def apart(a: Column, start: Column, end: Column) -> Column:
        return (a["end"] <= start) | (end <= a["start"])

    def free(part: Column) -> Column:
        near = F.filter(base, lambda b: ~apart(b, F.get(part, F.lit(0))["start"], F.element_at(part, -1)["end"]))
        return let(near, lambda near: F.filter(part, lambda t: F.forall(near, lambda b: apart(b, t["start"], t["end"]))))

    return F.coalesce(F.flatten(F.transform(_blocks(tokens, 512), free)), F.array().cast(_SPAN))


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, less nine if over nine."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: let(F.regexp_replace(part, "^0+", ""), lambda number: (
            F.length(number) < 4) & (F.coalesce(F.substring(number, 1, 3).try_cast("int"), F.lit(0)) < 256)))
    if kind == "card":
        return F.length(digits).between(13, 19) & _luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def known_formats(text: Column) -> Column:
    """All valid matches of the fixed formats, by kind as in ``KINDS``, then by place."""
    def of(kind: str) -> Column:
        good = F.filter(located(text, FORMATS[kind]), lambda row: _valid(kind, row["hit"]))
        return F.transform(good, lambda row: F.struct(F.lit(kind).alias("kind"), *[
            row[c].alias(c) for c in ("start", "end", "hit", "context")]))

    return F.concat(*[of(kind) for kind in KINDS])


def alike(kind: Column, value: Column) -> Column:
    """Whether an unseen ``value`` looks like one of its kind."""
    return F.coalesce(*[F.when(kind == name, value.rlike(rx)) for name, rx in LIKE.items()])


def score_patterns(edges: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                   min_score: float = MIN_SCORE) -> DataFrame:
    """``context, kind, score`` of the patterns that are good enough.

    ``edges`` holds ``context``, ``value`` and ``seed``, the kind if a fixed format found the value, else null; each
    combination once.  In each round a value counts 1 for the kind of its format, and otherwise as much as the other
    good patterns make of it: no pattern confirms itself.  A pattern's score is the sum of its values' worth over their
    number.  It needs ``min_seeds`` values worth ``min_score``.  The kind with the best score wins.
    """
    size = saved(edges.groupBy("context").agg(F.count_distinct("value").alias("n")))
    seeds = edges.where("seed is not null").select("context", F.col("seed").alias("kind"), F.lit(1.0).alias("worth"))
    unseen = edges.where("seed is null").select("context", "value")
    worths, good = seeds, None
    for _ in range(rounds):
        if good is not None:
            votes = saved(unseen.join(good, "context").where(alike(F.col("kind"), F.col("value"))).select(
                "context", "value", "kind", F.log(1 - F.least("score", F.lit(1 - 1e-9))).alias("doubt")))
            values = votes.groupBy("value", "kind").agg(F.sum("doubt").alias("all"))
            worths = seeds.unionByName(unseen.join(values, "value").join(votes, ["context", "value", "kind"], "left").select(
                "context", "kind", (1 - F.exp(F.col("all") - F.coalesce("doubt", F.lit(0.0)))).alias("worth")))
        good = saved(worths.groupBy("context", "kind").agg(
            F.count_if(F.col("worth") >= min_score).alias("sure"), F.sum("worth").alias("sum")).where(
                F.col("sure") >= min_seeds).join(size, "context").select(
                    "context", "kind", (F.col("sum") / F.col("n")).alias("score")).where(F.col("score") >= min_score))
    return good.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"), F.max("score").alias("score"))


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, known, found``: spans by fixed format, and those that context adds, for every row of ``docs``.

    Spans are structs of ``kind``, ``start`` and ``end`` in code points, the end not included, by kind and place.  A
    null or empty text has none.  Added spans never overlap those of a fixed format.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def spans(base: Column) -> Column:
        tokens = F.when(text.rlike(f"[0-9@]|{_AT}"), located(text, TOKEN)).otherwise(F.array().cast(_SPAN))
        return F.struct(base.alias("known"), let(tokens, lambda tokens: outside(tokens, base)).alias("free"))

    base = F.when(text.rlike("[0-9@]"), known_formats(text)).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,hit:string,context:string>>"))
    rows = saved(docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                             let(base, spans).alias("_s")).select("_row", "_id", "_s.*"))

    def instances(column: str, kind: Column) -> DataFrame:
        return rows.select("_row", F.explode(column).alias("s")).select(
            "_row", "s.context", F.lower("s.hit").alias("value"), kind.alias("seed"),
            "s.start", "s.end").where("context is not null")

    unseen = instances("free", F.lit(None).cast("string"))
    edges = saved(instances("known", F.col("s.kind")).union(unseen).select("context", "value", "seed").distinct())
    good = score_patterns(edges)
    added = unseen.join(good, "context").where(alike(F.col("kind"), F.col("value"))).groupBy("_row").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("found"))
    plain = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(added, "_row", "left").select(
        F.col("_id").alias(id_col), plain.alias("known"),
        F.coalesce("found", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("found"))
