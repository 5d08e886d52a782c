"""Mix sources of documents to target numbers of words by entropy balancing.

Each document gets a rate between 0 and 2, the number of times the mix should read it. Among all rates
that give a source its target, the ones closest in entropy to reading every document once are tilted
exponentially by document size, with one factor per source: rate = 2 / (1 + exp(-factor * size)). The
factors solve a convex problem; Newton's method finds them, each step one grouped sum over all sizes.

Rates become whole copies (0, 1 or 2) in three steps. The `LONGEST` documents of each source are rounded first,
and the others are tilted again towards what these leave of the target. Then the others carry the remainder from
document to document in order of size; of `STARTS` remainders to begin with, the best is taken. Last, the longest
documents close the gap that is left: all their possible copies are compared, and of those that come close to the
target, the ones nearest to the rates are taken. So small sources meet their targets too. Reruns agree.

Null sources form one source of their own, the last. Null texts have no words, and a source without words
has the target 0. Everything runs on built-in functions; the driver holds one number per source.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.config import shared_dir

MOST_COPIES = 2
STARTS = 32
LONGEST = 10  # documents of a source that are rounded together: 3 ** 10 ways
GROUP_ROWS = 100_000  # documents of one source and size that are rounded together
MOST_SOURCES = 100_000
_STEPS = 100
_NEAR = 1e-7  # of a source's size
_CLOSE = 1e-3  # of the target: nearer sums of whole copies count as equal


def word_count(text_col: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def share_out(sizes: dict[str | None, int], weights: Iterable[float], share: float) -> dict[str | None, float]:
    """Words for each source: `share` of all words by weight (dealt by name, null last, repeating), at most
    `MOST_COPIES` times the source's own; what is left over goes to the others by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_ = dict(zip(names, cycle(weights)))
    left, out = share * sum(sizes.values()), {}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s, w in open_.items() if unit * w > MOST_COPIES * sizes[s]]
        if not full:
            return out | {s: unit * w for s, w in open_.items()}
        for s in full:
            out[s] = float(MOST_COPIES * sizes[s])
            left -= out[s]
            del open_[s]
    return out


def _per_source(df: DataFrame, values: dict[str | None, tuple[float | None, ...]], names: tuple[str, ...]) -> DataFrame:
    """Attach numbers kept by source. At most `MOST_SOURCES` rows are broadcast."""
    rows = json.dumps([{"of": s} | dict(zip(names, v, strict=True)) for s, v in values.items()])
    ddl = f"array<struct<of:string,{','.join(f'{n}:double' for n in names)}>>"
    table = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(rows), ddl)))
    return df.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _rate(factor: str) -> Column:
    return F.lit(float(MOST_COPIES)) / (1 + F.exp(-F.col(factor) * F.col("size") / F.col("unit")))


def tilt_factors(
    sizes: DataFrame,
    units: dict[str | None, float],
    targets: dict[str | None, float],
    first: dict[str | None, float] | None = None,
) -> dict[str | None, float]:
    """Newton's method on the convex dual, for all sources at once, kept inside shrinking bounds.

    `sizes` has `source`, `size` and `n` (how many documents); sizes count in `units`. The search starts at `first`.
    """
    factor = dict(first) if first else dict.fromkeys(targets, 0.0)
    low, high = dict.fromkeys(targets, -1e6), dict.fromkeys(targets, 1e6)
    open_ = {s for s, t in targets.items() if t > 0}
    for _ in range(_STEPS):
        if not open_:
            break
        rated = _per_source(sizes, {s: (factor[s], units[s]) for s in open_}, ("factor", "unit")).where("unit IS NOT NULL")
        rate, size, n = _rate("factor"), F.col("size"), F.col("n")
        slope = n * size * size / F.col("unit") * rate * (1 - rate / MOST_COPIES)
        sums = rated.groupBy("source").agg(F.sum(n * size * rate).alias("got"), F.sum(slope).alias("slope"), F.sum(n * size).alias("all"))
        for r in sums.collect():
            s, gap = r["source"], targets[r["source"]] - r["got"]
            if abs(gap) <= _NEAR * r["all"]:
                open_.discard(s)
                continue
            (low if gap > 0 else high)[s] = factor[s]
            step = factor[s] + gap / r["slope"] if r["slope"] > 0 else None
            factor[s] = step if step is not None and low[s] < step < high[s] else (low[s] + high[s]) / 2
    return factor


def _longest(counts: DataFrame) -> DataFrame:
    """The `LONGEST` longest documents of each source, as places in their groups (`source`, `size`, `part`)."""
    by_size = Window.partitionBy("source").orderBy(F.desc("size"), "part")
    groups = counts.withColumn("at", F.row_number().over(by_size)).where(F.col("at") <= LONGEST)
    places = F.sequence(F.lit(1), F.least("n", F.lit(LONGEST)).cast("int"))
    single = groups.select("source", "size", "part", F.explode(places).alias("place"))
    by_place = Window.partitionBy("source").orderBy(F.desc("size"), "part", "place")
    return single.withColumn("at", F.row_number().over(by_place)).where(F.col("at") <= LONGEST).drop("at")


def _round_together(longest: DataFrame, wanted: dict[str | None, tuple[float | None, ...]]) -> DataFrame:
    """Add whole `copies` to the longest documents, whose words come close to what is `wanted` of them.

    `wanted` has the factor, unit and words by source; without words, those of the rates are meant.
    """
    rated = _per_source(longest, wanted, ("factor", "unit", "want")).withColumn("rate", _rate("factor"))
    want = F.coalesce(F.first("want"), F.sum(F.col("size") * F.col("rate")))
    document = F.struct("size", "part", "place", "rate")
    sources = rated.groupBy("source").agg(F.sort_array(F.collect_list(document)).alias("docs"), want.alias("want"))
    # Each way to copy the documents: its words, its distance from the rates, its copies as digits to the base 3.
    ways = f"""aggregate(docs, array(struct(0L AS words, 0D AS off, 0L AS digits)), (ways, d) -> flatten(transform(
        sequence(0, {MOST_COPIES}), c -> transform(ways, w -> struct(
            w.words + c * d.size AS words, w.off + abs(c - d.rate) AS off, w.digits * {MOST_COPIES + 1} + c AS digits)))))"""
    best = f"array_min(transform({ways}, w -> struct(greatest(abs(w.words - want) - {_CLOSE} * abs(want), 0D), w.off, w.digits))).digits"
    digit = F.expr(f"digits div cast(power({MOST_COPIES + 1}, size(docs) - 1 - at) as bigint) % {MOST_COPIES + 1}")
    chosen = sources.withColumn("digits", F.expr(best)).select("source", "docs", "digits", F.posexplode("docs").alias("at", "d"))
    return chosen.select("source", "d.size", "d.part", "d.place", digit.cast("int").alias("copies"))


def _groups(sizes: DataFrame, known: dict[str | None, tuple[float, ...]]) -> tuple[DataFrame, dict[str | None, int]]:
    """The rate of every group of documents, and where its first one stands in the source's running sum.

    The sum starts where the whole copies of all groups come nearest to the source's target. Also returns the
    words of these copies by source.
    """
    groups = _per_source(sizes, known, ("factor", "unit", "aim"))
    before = Window.partitionBy("source").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("rate", F.when(F.col("aim") > 0, _rate("factor")).otherwise(0.0))
    groups = groups.withColumn("start", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0.0))).checkpoint()
    tried = groups.withColumn("shift", F.explode(F.array(*[F.lit((k + 0.5) / STARTS) for k in range(STARTS)])))
    copies = F.floor(F.col("start") + F.col("n") * F.col("rate") + F.col("shift")) - F.floor(F.col("start") + F.col("shift"))
    taken = tried.groupBy("source", "shift").agg(F.sum(copies * F.col("size")).alias("taken"), F.first("aim").alias("aim"))
    nearest = F.min(F.struct(F.abs(F.col("taken") - F.col("aim")), "shift", "taken"))
    best = taken.groupBy("source").agg(nearest.alias("best")).select("source", "best.shift", "best.taken").collect()
    shifted = _per_source(groups, {r["source"]: (r["shift"],) for r in best}, ("shift",))
    return shifted.withColumn("start", F.col("start") + F.col("shift")), {r["source"]: r["taken"] for r in best}


def mix(
    docs: DataFrame,
    size: Column | None = None,
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
) -> DataFrame:
    """Every row of `docs` as a struct `row`, with its `size` (by default the words of its text),
    `source_size`, `target` and `copies` (0 to 2)."""
    shared_dir(docs.sparkSession)
    columns = {
        "row": F.struct("*"),
        "source": F.col(source_col).cast("string"),
        "size": word_count(text_col) if size is None else size,
        "order": F.xxhash64(*docs.columns),
    }
    sized = docs.select(*[c.alias(n) for n, c in columns.items()])
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    per_source = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")), F.sum("n"), F.max("n"))
    per_source = per_source.limit(MOST_SOURCES + 1).collect()
    if len(per_source) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: group them first")
    totals = {r[0]: r[1] for r in per_source}
    targets = share_out(totals, weights, share)
    units = {r[0]: max(r[1] / r[2], 1.0) for r in per_source}
    factors = tilt_factors(sizes, units, targets)

    # Documents of one source and size are rounded together, in parts of bounded size.
    parts = max([r[3] for r in per_source], default=0) // GROUP_ROWS + 1
    sized = sized.withColumn("part", F.pmod("order", F.lit(parts)))
    keys = ["source", "size", "part"]
    counts = sizes.withColumn("part", F.lit(0).cast("long"))
    if parts > 1:
        counts = sized.groupBy(*keys).agg(F.count("*").alias("n"))
    longest = _longest(counts).checkpoint()
    rounded = _round_together(longest, {s: (factors[s], units[s], None if targets[s] > 0 else 0.0) for s in totals})
    held = {r[0]: r[1:] for r in rounded.groupBy("source").agg(F.sum("size"), F.sum(F.col("size") * F.col("copies"))).collect()}
    aims = {s: min(max(targets[s] - held[s][1], 0.0), float(MOST_COPIES * (totals[s] - held[s][0]))) for s in totals}

    apart = longest.groupBy(F.struct(*keys).alias("group")).agg(F.count("*").alias("apart"))
    others = counts.join(apart, F.struct(*keys).eqNullSafe(F.col("group")), "left")
    others = others.select(*keys, (F.col("n") - F.coalesce("apart", F.lit(0))).alias("n")).checkpoint()
    again = tilt_factors(others, units, aims, factors)
    groups, taken = _groups(others, {s: (again[s], units[s], aims[s]) for s in totals})
    rounded = _round_together(longest, {s: (factors[s], units[s], max(targets[s] - taken[s], 0.0)) for s in totals})
    by_place = F.sort_array(F.collect_list(F.struct("place", "copies")))["copies"]
    rounded = rounded.groupBy(F.struct(*keys).alias("long_group")).agg(by_place.alias("first_copies"))

    groups = groups.join(rounded, F.struct(*keys).eqNullSafe(F.col("long_group")), "left")
    groups = _per_source(groups, {s: (totals[s], targets[s]) for s in totals}, ("source_size", "target")).select(
        F.struct(*keys).alias("group"), "rate", "start", F.coalesce("first_copies", F.array().cast("array<int>")).alias("first_copies"),
        F.col("source_size").cast("long").alias("source_size"), "target",
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("order"))
    placed = sized.join(groups, F.struct(*keys).eqNullSafe(F.col("group"))).withColumn("place", place)
    upto = lambda i: F.floor(F.col("start") + (i - F.size("first_copies")) * F.col("rate"))
    carried = F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), upto(F.col("place")) - upto(F.col("place") - 1)))
    copies = F.coalesce(F.get("first_copies", F.col("place") - 1), carried)
    return placed.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def repeat_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of `docs`."""
    return mix(docs, **options).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
