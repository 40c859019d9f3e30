"""Personal data in texts: strict patterns, plus spans that boosted trees accept.

Everything runs in Spark's own expressions.  Strict patterns with validation
find e-mail addresses, IP addresses, payment cards and phone numbers.
Looser generators propose further, possibly overlapping candidates: written
out addresses, and numbers grouped in other ways, of which a run of digit
groups may hold several.  Gradient-boosted trees, fitted
on format and context features of spans that validation settled, score the
candidates; one threshold per kind, calibrated on rows held back from the
fit, decides which are accepted, and the best of those that overlap are added.
The fitted trees are plain nested conditions,
so scoring needs no shuffle and no exchange with another process.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import lineage_cut

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: Start of a run of the given characters, or the place where the last match ended.
_RUN = r"(?:\G|(?<![{0}]))[{0}]++"
_LOCAL = "A-Za-z0-9._%+-"
STRICT = (
    _RUN.format(_LOCAL) + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    _RUN.format("0-9") + r"(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?+[0-9])++",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
#: Addresses written out in words.
WRITTEN = (
    _RUN.format(_LOCAL) + r"\x20?+[(\[]at[)\]]\x20?+[A-Za-z0-9-]++(?:(?:\.|\x20?+[(\[]dot[)\]]\x20?+)[A-Za-z0-9-]++)++"
)
#: A group of digits that no letter follows, save for an extension as in x12, and a run of groups with 7 digits or more.
_GROUP = r"[0-9]++(?:(?![A-Za-z])|(?=[xX][0-9]|[eE]xt))"
_GAP = r"[\x20().-]{1,2}+"
NUMBERS = rf"(?<![0-9A-Za-z])(?=[0-9](?:[\x20().-]{{0,2}}+[0-9]){{6}}){_GROUP}(?:{_GAP}{_GROUP})*+"
#: Usual grouping of phone and card numbers, which shows where a number ends among others written alike.
USUAL = rf"^(?:(?:[0-9]{{1,3}}{_GAP})?[0-9]{{3}}{_GAP}[0-9]{{3}}{_GAP}[0-9]{{4}}|[0-9]{{4}}(?:{_GAP}[0-9]{{4}}){{3}}|[0-9]{{4}}{_GAP}[0-9]{{6}}{_GAP}[0-9]{{5}})$"
MIN_DIGITS, MAX_DIGITS = 7, 19
CONTEXT_CHARS = 24
#: Items whose offsets are added up together.
BLOCK = 64
FEATURES = {
    "chars": lambda s: F.length(F.translate(s.found, "+", "")),
    "digits": lambda s: F.length(digits_of(s.found)),
    "groups": lambda s: F.regexp_count(s.found, F.lit("[0-9]+")),
    "dots": lambda s: F.length(s.found) - F.length(F.translate(s.found, ".", "")),
    "hyphens": lambda s: F.length(s.found) - F.length(F.translate(s.found, "-", "")),
    "spaces": lambda s: F.length(s.found) - F.length(F.translate(s.found, " ", "")),
    "brackets": lambda s: F.length(s.found) - F.length(F.translate(s.found, "()[]", "")),
    "checksum": lambda s: luhn(s.found).cast("int"),
    "octets": lambda s: small_parts(s.found).cast("int"),
    "kind": lambda s: s.kind,
    "mail_cue": lambda s: s.before.rlike(r"(?i)mail|contact|write").cast("int"),
    "phone_cue": lambda s: s.before.rlike(r"(?i)phone|tel|call|mobile|fax").cast("int"),
    "card_cue": lambda s: s.before.rlike(r"(?i)card|visa|credit|debit").cast("int"),
    "host_cue": lambda s: s.before.rlike(r"(?i)\bip\b|host|server|address").cast("int"),
}


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of a text pass the Luhn checksum."""
    digits = digits_of(text)

    def term(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.when(F.length(digits) > 0, F.sequence(F.lit(1), F.length(digits))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(places, F.lit(0), lambda total, place: total + term(place)) % 10 == 0


def small_parts(text: Column) -> Column:
    """Whether all parts between dots are numbers up to 255."""
    return F.forall(F.split(text, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))


def valid(kind: int, text: Column) -> Column:
    """Whether a match of a strict pattern is accepted."""
    n = F.length(digits_of(text))
    return {
        EMAIL: lambda: F.lit(True),
        IP: lambda: small_parts(text),
        CARD: lambda: n.between(14, 19) & luhn(text),
        PHONE: lambda: n.between(10, 15),
    }[kind]()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def in_blocks(items: Column, length: Callable[[Column], Column], place: Callable[[Column, Column], Column]) -> Column:
    """``place(item, offset)`` per item, where the offset is the total ``length`` of all items before it.

    Arrays cannot grow in place, so offsets are added up block by block; the
    time of a text with many items stays in proportion to them.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))

    def offsets(block: Column, first: Column) -> Column:
        return F.aggregate(block, F.array(first), lambda at, i: F.concat(at, F.array(F.element_at(at, -1) + length(i))))

    blocks = F.transform(starts, lambda at: F.slice(items, at, BLOCK))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, i: n + length(i)))
    firsts = F.aggregate(totals, F.array(F.lit(0)), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
    placed = F.zip_with(
        blocks, F.slice(firsts, 1, F.size(blocks)), lambda block, first: F.zip_with(
            block, F.slice(offsets(block, first), 1, F.size(block)), place
        )
    )
    return F.flatten(placed)


def matches(text: Column, pattern: str, kind: Column | int) -> Column:
    """All matches from left to right: array of (start, stop, kind, found, before), in code points.

    ``before`` is the text just in front.  ``kind`` may be a function of the match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    empty = F.array().cast("array<struct<start:int,stop:int,kind:int,found:string,before:string>>")

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair.gap)
        return F.struct(
            start.alias("start"),
            (start + F.length(pair.m)).alias("stop"),
            (kind(pair.m) if callable(kind) else F.lit(kind)).cast("int").alias("kind"),
            pair.m.alias("found"),
            F.right(pair.gap, F.lit(CONTEXT_CHARS)).alias("before"),
        )

    whole = once(
        F.filter(pairs, lambda p: p.m.isNotNull()),
        lambda p: in_blocks(p, lambda pair: F.length(pair.gap) + F.length(pair.m), span),
    )
    return F.when(text.rlike(pattern), whole).otherwise(empty)


def _shape(found: Column) -> Column:
    """Kind that a loosely written number looks like."""
    n = F.length(digits_of(found))
    return F.when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$"), IP).when(n >= 14, CARD).otherwise(PHONE)


def _numbers(run: Column) -> Column:
    """Numbers that a run of digit groups may hold, in order of their end; ``run`` has fields run and groups.

    A number is a row of whole groups.  It ends where the run does or at a
    separator that it does not hold itself, unless it is grouped as usual.
    """
    whole, groups = run.run, run.groups

    def joined(first: Column, n: Column) -> Column:
        return F.array_join(F.transform(F.slice(groups, first + 1, n), lambda g: F.concat(g.before, g.found)), "")

    def number(first: Column, last: Column) -> Column:
        inner = F.transform(F.slice(groups, first + 2, last - first), lambda g: g.before)
        outer = F.array_compact(F.array(F.get(groups, first).before, F.get(groups, last + 1).before))
        return F.struct(
            first.alias("first"),
            F.get(groups, first).start.alias("start"),
            F.get(groups, last).stop.alias("stop"),
            F.concat(F.get(groups, first).found, joined(first + 1, last - first)).alias("found"),
            F.arrays_overlap(inner, outer).alias("cut"),
        )

    def ending(last: Column) -> Column:
        firsts = F.sequence(F.greatest(last - MAX_DIGITS + 1, F.lit(0)), last)
        return F.filter(
            F.transform(firsts, lambda first: number(first, last)),
            lambda s: F.length(digits_of(s.found)).between(MIN_DIGITS, MAX_DIGITS) & (~s.cut | s.found.rlike(USUAL)),
        )

    def placed(s: Column) -> Column:
        near = F.least(s.first, F.lit(CONTEXT_CHARS))
        before = F.concat(whole.before, joined(s.first - near, near), F.get(groups, s.first).before)
        return F.struct(
            (whole.start + s.start).alias("start"),
            (whole.start + s.stop).alias("stop"),
            _shape(s.found).cast("int").alias("kind"),
            s.found,
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        )

    return F.transform(F.flatten(F.transform(F.sequence(F.lit(0), F.size(groups) - 1), ending)), placed)


def with_candidates(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with columns _strict (accepted spans), _failed (strict matches that fail) and _loose (candidates).

    ``_loose`` holds an array for each place in the text; only candidates of one array may overlap.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    docs = docs.withColumns({f"_{KINDS[k]}": matches(body, STRICT[k], k) for k in range(4)})
    runs = F.transform(
        matches(body, NUMBERS, PHONE), lambda r: F.struct(r.alias("run"), matches(r.found, "[0-9]+", PHONE).alias("groups"))
    )
    docs = docs.withColumn("_loose", F.concat(F.array(matches(body, WRITTEN, EMAIL)), F.transform(runs, _numbers)))

    def settled(kind: int, good: bool) -> Column:
        return F.filter(f"_{KINDS[kind]}", lambda s: valid(kind, s.found) == good)

    accepted, failed = ([settled(kind, good) for kind in range(4)] for good in (True, False))
    return docs.withColumns({"_strict": F.concat(*accepted), "_failed": F.concat(*failed)}).drop(*[f"_{k}" for k in KINDS])


def described(spans: Column) -> Column:
    """Spans with their features as further fields."""

    def fields(s: Column) -> Column:
        values = [feature(s).cast("double").alias(name) for name, feature in FEATURES.items()]
        return F.struct(s.start, s.stop, s.kind.alias("as_kind"), *values)

    return F.transform(spans, fields)


@dataclass(frozen=True)
class Selector:
    """Fitted trees as text, their weights, and the least score per kind that adds a candidate."""

    trees: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    thresholds: dict[int, float] = field(default_factory=dict)

    def score(self, span: Column) -> Column:
        """Probability that a described span is personal data, to three places."""
        margins = [weight * _tree(iter(tree.splitlines()), span) for tree, weight in zip(self.trees, self.weights)]
        return F.round(1 / (1 + F.exp(-2 * reduce(lambda a, b: a + b, margins))), 3)

    def accepted(self, spans: Column) -> Column:
        """Those of the described spans that reach the threshold of their kind: (start, stop, kind, score)."""
        if not self.thresholds:
            return F.transform(F.slice(spans, 1, 0), lambda s: F.struct(s.start, s.stop, s.as_kind, F.lit(0.0).alias("score")))
        scored = F.transform(spans, lambda s: F.struct(s.start, s.stop, s.as_kind, self.score(s).alias("score")))
        rules = [lambda s, k=kind, t=least: (s.as_kind == k) & (s.score >= t) for kind, least in self.thresholds.items()]
        return F.filter(scored, lambda s: reduce(lambda a, b: a | b, [rule(s) for rule in rules]))


def best_apart(spans: Column) -> Column:
    """Spans that do not overlap and have the largest sum of scores; of equal sums, the one that covers more.

    ``spans`` is in order of the ends.  The best choice up to each end is
    kept for as many ends as a number of ``MAX_DIGITS`` groups can reach back.
    """
    reach = MAX_DIGITS * MAX_DIGITS
    nothing = F.struct(F.lit(0).alias("stop"), F.lit(0.0).alias("total"), F.slice(spans, 1, 0).alias("kept"))

    def add(choices: Column, s: Column) -> Column:
        before = F.element_at(F.filter(choices, lambda c: c.stop <= s.start), -1)
        total = before.total + s.score + (s.stop - s.start) * 1e-6
        choice = F.struct(s.stop.alias("stop"), total.alias("total"), F.concat(before.kept, F.array(s)).alias("kept"))
        recent = F.slice(choices, F.greatest(F.size(choices) - reach, F.lit(0)) + 1, reach)
        return F.when(total > F.element_at(choices, -1).total, F.concat(recent, F.array(choice))).otherwise(choices)

    chosen = F.aggregate(spans, F.array(nothing), add, lambda choices: F.element_at(choices, -1).kept)
    return F.when(F.size(spans) > 1, chosen).otherwise(spans)


def _tree(lines: Iterator[str], span: Column) -> Column:
    """A fitted tree, printed as nested If, Else and Predict lines, as a conditional expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    number, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree(lines, span)
    next(lines)
    return F.when(span[list(FEATURES)[int(number)]] <= float(limit), left).otherwise(_tree(lines, span))


def fit_selector(
    docs: DataFrame, max_docs: int = 20_000, precision: float = 0.98, doc_id: str = "doc_id", text: str = "text"
) -> Selector:
    """Learn which loose candidates to accept.

    Spans that validation accepts are positive examples; cards, addresses and
    phone numbers that fail it, and numbers too short for any kind, are
    negative.  The trees are fitted on three quarters of the examples in at
    most ``max_docs`` different documents (those with the smallest hashes).
    All other examples of the whole table are held back: a kind's threshold is
    the least score from which ``precision`` of its held-back spans are
    positive.  A kind so rare that no positive one is held back is judged by
    all its examples.  Kinds without such a score add nothing, nor does a table
    without examples of both sorts.
    """
    rows = docs.select(F.xxhash64(doc_id, text).alias("_key"), F.col(text).alias("text"))
    last = rows.select("_key").distinct().orderBy("_key").limit(max_docs).agg(F.max("_key")).first()[0]
    if last is None:
        return Selector()
    sampled = _examples(rows.where(F.col("_key") <= last)).where("not held_back")
    train = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        sampled.dropDuplicates(["_key", "start", "stop", "as_kind"])
    )
    train = lineage_cut(train.repartition(2))
    if train.agg(F.countDistinct("label")).first()[0] < 2:
        return Selector()
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(train)
    selector = Selector(tuple(_printed(model.toDebugString)), tuple(model.treeWeights))
    scored = _examples(rows).withColumn("s", F.struct("as_kind", *FEATURES)).select(
        "as_kind",
        "label",
        selector.score(F.col("s")).alias("score"),
        ((F.col("_key") > last) | F.col("held_back")).alias("held_back"),
    )
    counts = scored.groupBy("as_kind", "score", "held_back").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    counts = counts.collect()
    thresholds = {}
    for kind in range(4):
        every = [r for r in counts if r.as_kind == kind]
        held_back = [r for r in every if r.held_back]
        judged = held_back if any(r.good for r in held_back) else every
        good = n = 0
        for score in sorted({r.score for r in judged}, reverse=True):
            good += sum(r.good for r in judged if r.score == score)
            n += sum(r.n for r in judged if r.score == score)
            if good and good >= precision * n:
                thresholds[kind] = score
    return Selector(selector.trees, selector.weights, thresholds)


def _examples(rows: DataFrame) -> DataFrame:
    """Described spans that validation settled, with their label, from rows of (_key, text)."""
    found = with_candidates(rows, "text")
    settled = F.filter("_failed", lambda s: (s.kind != CARD) | ~F.length(digits_of(s.found)).between(7, 13))
    examples = F.concat(
        F.transform(described(F.col("_strict")), lambda s: F.struct(s.alias("s"), F.lit(1.0).alias("label"))),
        F.transform(described(settled), lambda s: F.struct(s.alias("s"), F.lit(0.0).alias("label"))),
    )
    table = found.select("_key", F.explode(examples).alias("e")).select("_key", "e.label", "e.s.*")
    return table.withColumn("held_back", F.pmod(F.xxhash64("_key", "start"), F.lit(4)) == 0)


def _printed(trees: str) -> list[str]:
    """The trees of a printed ensemble, each as its own lines."""
    return [part.split("\n", 1)[1].rstrip() for part in re.split(r"\n\s+(?=Tree \d+ )", trees)[1:]]


def find_personal_data(docs: DataFrame, selector: Selector, text: str = "text", spans: str = "pii") -> DataFrame:
    """``docs`` with all personal data found in each whole text.

    The new column holds structs (start, stop, kind, strict) in order of
    start and kind; positions count code points, ``stop`` is exclusive,
    ``kind`` is an index into ``KINDS``, and ``strict`` tells spans of the
    strict patterns from those the trees added.  Strict spans of different
    kinds may overlap; added ones overlap nothing.  Missing and empty texts
    give an empty array.  Columns named like the new one are replaced.
    """
    rows = with_candidates(docs, text)
    base = F.transform("_strict", lambda s: F.struct(s.start, s.stop, s.kind, F.lit(True).alias("strict")))

    def free(group: Column) -> Column:
        return F.filter(group, lambda s: ~F.exists("_strict", lambda t: (s.start < t.stop) & (t.start < s.stop)))

    accepted = F.transform("_loose", lambda group: selector.accepted(described(free(group))))
    added = F.transform(
        F.flatten(F.transform(accepted, best_apart)),
        lambda s: F.struct(s.start, s.stop, s.as_kind.alias("kind"), F.lit(False).alias("strict")),
    )

    def apart(out: Column, s: Column) -> Column:
        last = F.get(out, F.size(out) - 1).stop
        return F.when(F.coalesce(s.start < last, F.lit(False)), out).otherwise(F.concat(out, F.array(s)))

    added = F.aggregate(F.array_sort(added), F.slice(added, 1, 0), apart)
    ordered = F.array_sort(
        F.transform(F.concat(base, added), lambda s: F.struct(s.start, s.kind, s.stop, s.strict))
    )
    return rows.withColumn(spans, ordered).drop("_strict", "_failed", "_loose")


def redact(docs: DataFrame, text: str = "text", spans: str = "pii") -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one mark, named after the first.  Texts without
    spans, missing ones included, stay as they are.
    """
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def step(state: Column, s: Column) -> Column:
        between = F.substring(F.col(text), state.at + 1, s.start - state.at)
        fresh = s.start >= state.at
        return F.struct(
            F.greatest(state.at, s.stop).alias("at"),
            F.when(fresh, F.concat(state.out, F.array(between, F.get(names, s.kind)))).otherwise(state.out).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state.out, ""), F.substring(F.col(text), state.at + 1, F.length(F.col(text))))

    cleaned = F.aggregate(F.col(spans), start, step, finish)
    return docs.withColumn(text, F.when(F.size(spans) > 0, cleaned).otherwise(F.col(text)))
